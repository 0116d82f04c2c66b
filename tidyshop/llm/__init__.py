"""Operators that turn a crawl of documents into training data for language models.

Each module holds one operator on plain DataFrames; ``jobs`` applies them to the stored
tables. The package uses the library's session helpers and is used by nothing else in it.
"""

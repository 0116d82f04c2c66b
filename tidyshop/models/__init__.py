"""Clustering, prediction and recommendation on the prepared tables (Spark ML)."""

"""Marketplace jobs built from the generic operators."""

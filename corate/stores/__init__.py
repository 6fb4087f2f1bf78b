"""Ratings, indexes and models, persisted as plain Parquet tables that jobs keep up to date."""

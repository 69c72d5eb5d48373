"""Queries, maintenance jobs and data quality checks for the listing store."""

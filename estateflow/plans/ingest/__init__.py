"""Ingest captured pages and card rows into CSV snapshots and the listing store."""

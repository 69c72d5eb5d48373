"""Readers and writers: input tables, raw files, CSV snapshots, listing stores and result tables."""

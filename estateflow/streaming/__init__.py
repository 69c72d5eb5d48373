"""Structured Streaming jobs that keep tables correct despite late-arriving and duplicate rows."""

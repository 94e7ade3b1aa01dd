"""Structured Streaming jobs over landing files: ingest, audit, trailing features and scoring on arrival."""

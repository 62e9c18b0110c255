"""Structured Streaming jobs over landed file rows: incremental ingest with
quarantine of rejected files, and a running landing monitor."""

"""Structured Streaming jobs: keep the profile table current as writes arrive,
answer lookups as they arrive, and ingest save requests from the log."""

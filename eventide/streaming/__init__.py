"""Restartable Structured Streaming jobs: event ingest (serving upsert and
history append from one topic stream) and change-capture sync."""

"""Streaming ingestion of the behavior feed and live aggregates over it."""

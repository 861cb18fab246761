"""Structured Streaming: ingest delivered feed files and keep reports current."""

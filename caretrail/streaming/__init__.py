"""Structured Streaming jobs: incremental file ingest, HL7 stream, running counts and alerts."""

"""Incremental ingest and streaming versions of the conformance and totals jobs."""

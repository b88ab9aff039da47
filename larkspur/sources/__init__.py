"""Readers for the raw inputs, stream sources and idempotent sinks."""

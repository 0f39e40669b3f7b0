"""Structured Streaming versions of the model tables (update-mode state, idempotent sinks)."""

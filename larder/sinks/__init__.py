"""Idempotent sinks: failed writes can be retried without losing or duplicating rows."""

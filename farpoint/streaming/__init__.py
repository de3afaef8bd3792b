"""Structured Streaming: file-table sources, idempotent per-batch sinks, stateful jobs."""

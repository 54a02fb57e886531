"""Structured Streaming: topics, restartable runs, idempotent sinks and stateful operators."""

"""Structured Streaming building blocks: runners, counts and per-key state."""

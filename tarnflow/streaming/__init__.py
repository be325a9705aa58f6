"""Structured Streaming building blocks: triggers, sinks, cross-batch state and job execution."""

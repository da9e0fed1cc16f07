"""Structured Streaming jobs with checkpoints and restart-safe outputs."""

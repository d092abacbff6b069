"""Structured Streaming jobs with checkpoints, upserting sinks and resumable runs."""

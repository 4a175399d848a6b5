"""Structured Streaming jobs that incrementally update tables and resume from checkpoints."""

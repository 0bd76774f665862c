"""Structured Streaming jobs over landing folders, resumable from their checkpoints."""

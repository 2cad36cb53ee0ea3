"""Streaming jobs that process input in micro-batches and resume exactly where they stopped."""

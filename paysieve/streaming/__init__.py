"""Streaming jobs that run continuously, or process the available input and stop."""

"""Streaming jobs that process input incrementally as it arrives."""

"""Batch translation of natural-language question logs to SQL by matching against the column catalog."""

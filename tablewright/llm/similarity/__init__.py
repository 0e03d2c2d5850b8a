"""Near-duplicate detection for texts and vectors."""

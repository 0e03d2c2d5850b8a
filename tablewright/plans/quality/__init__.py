"""Data quality checks: validation against metadata, outlier detection and bias metrics."""

"""Skew-resistant ranking, quantile and join operators."""

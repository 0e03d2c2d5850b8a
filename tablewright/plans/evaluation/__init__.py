"""Evaluation metrics for logged model outputs."""

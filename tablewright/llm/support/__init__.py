"""Shared utilities for the corpus operators: array kernels, text blocks, column helpers and training samples."""

"""Data profiling and schema inference for the stored tables."""

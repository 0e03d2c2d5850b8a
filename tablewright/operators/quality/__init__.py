"""Data quality operators: profiling, schema inference, rule validation, and outlier and bias detection."""

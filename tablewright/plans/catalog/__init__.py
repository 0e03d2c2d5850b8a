"""Column catalog maintenance, validation and documentation."""

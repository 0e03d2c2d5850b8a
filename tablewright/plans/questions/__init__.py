"""Question log analysis and text-to-SQL translation."""

"""Reading tables and metadata files, and writing job outputs."""

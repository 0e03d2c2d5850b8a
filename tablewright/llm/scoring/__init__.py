"""Language models for document-level scoring."""

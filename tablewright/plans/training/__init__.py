"""Model training jobs for the census dataset."""

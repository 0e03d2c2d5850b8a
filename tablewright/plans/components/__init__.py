"""Principal component analysis (PCA) of the census data."""

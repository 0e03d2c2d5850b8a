"""Machine learning operators: data splitting, feature encoding, PCA, training and evaluation."""

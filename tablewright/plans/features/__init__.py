"""Model input preparation: targets, dataset splits and feature encodings."""

"""Model training and scoring for user-defined tables and targets."""

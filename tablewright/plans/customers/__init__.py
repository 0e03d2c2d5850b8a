"""Customer feature engineering and legacy customer data cleaning."""

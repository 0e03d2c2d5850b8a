"""The column catalog: one entry per dataset and column, stored as a table alongside the data."""

"""Common business analytics jobs on transaction data."""

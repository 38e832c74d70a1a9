"""Column expressions used across the ledger; all are built-in Spark functions."""

"""Column expressions for date arithmetic, deterministic random values and CSV parsing."""

"""Column expressions for amounts, timestamps, names and JSON values."""

"""Column expressions for local timestamps, monetary amounts, code labels and per-trip measures."""

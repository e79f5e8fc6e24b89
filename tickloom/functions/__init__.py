"""Column expressions for numeric operations, timestamps and the JSON wire formats."""

"""Column expressions, label rules and session helpers."""

"""Column expressions for parsing and validating feed text."""

"""Column expressions: JSON, typed values, money, display formats, names and encryption."""

"""Column expressions for timestamp and number parsing, seeded noise, and SQL string helpers."""

"""Column expressions for titles, timestamps and contributors."""

"""Column expressions for JSON, text and arrays, using only built-in Spark functions."""

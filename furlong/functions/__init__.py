"""Column expressions for parsing racing text. All are native Spark, and none raises on malformed input."""

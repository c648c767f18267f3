"""Column expressions based on Spark built-in functions, and two conversion helpers for Arrow batches."""

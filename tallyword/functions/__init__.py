"""Column expressions that supplement Spark's built-in functions, and helpers for Arrow batches."""

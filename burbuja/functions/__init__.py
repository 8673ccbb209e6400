"""Column expressions composed of Spark built-in functions."""

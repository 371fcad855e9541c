"""Column-expression helpers built only from Spark's built-in functions."""

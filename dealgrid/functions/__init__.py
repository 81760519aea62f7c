"""Column-expression and join helpers built from Spark's own functions."""

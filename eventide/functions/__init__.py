"""Column-level helpers built only from Spark SQL expressions, so they stay in
whole-stage code generation and need no Python worker."""

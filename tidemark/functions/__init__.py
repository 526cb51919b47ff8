"""Column-expression helpers built only from Spark's native functions, so
they stay inside whole-stage code generation."""

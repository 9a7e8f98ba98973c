"""Column expressions built only from Spark's native functions, so they stay in generated code."""

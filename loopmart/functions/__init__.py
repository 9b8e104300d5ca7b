"""Column expressions that use built-in Spark functions to benefit from code generation."""

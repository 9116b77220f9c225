"""Column expressions shared by the jobs. All use built-in Spark functions, so they benefit from code generation."""

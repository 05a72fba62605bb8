"""Column expressions composed only of Spark built-ins, so they all support code generation."""

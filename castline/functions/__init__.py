"""Column expressions that use Spark's built-in functions and are independent of session configuration."""

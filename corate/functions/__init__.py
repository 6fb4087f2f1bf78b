"""Column expressions based on built-in Spark functions. String arguments are SQL expressions."""

"""Column expressions built from native Spark functions, so no rows are serialised to Python."""

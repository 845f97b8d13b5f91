"""Column expressions: built-in Spark functions only, no shuffles and no Python workers."""

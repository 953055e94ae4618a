"""Column-level functions. All return built-in Spark expressions (no Python UDFs)."""

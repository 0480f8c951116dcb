"""Column expressions and generators, all native Spark expressions."""

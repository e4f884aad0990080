"""Column-level transforms, all built from native Spark SQL functions."""

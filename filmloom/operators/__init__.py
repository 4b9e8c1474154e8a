"""General-purpose DataFrame operators that give exact results with balanced partitions on large, skewed data."""

"""Column expressions: the per-value cleaning rules and calendar features."""

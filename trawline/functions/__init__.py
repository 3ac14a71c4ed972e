"""Column expressions for row-level transformations."""

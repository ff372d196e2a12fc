"""Table-level transformations."""

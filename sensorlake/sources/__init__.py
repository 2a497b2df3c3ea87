"""Reading and writing lake tables."""

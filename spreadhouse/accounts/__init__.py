"""User and transaction analytics computed directly from the source tables."""

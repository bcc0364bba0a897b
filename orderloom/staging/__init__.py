"""Staging layer that conforms each shop's source tables to a common schema."""

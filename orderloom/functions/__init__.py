"""Shared column expressions that define each business term in one place."""

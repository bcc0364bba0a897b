"""Domain-independent DataFrame operations that are robust to data skew."""

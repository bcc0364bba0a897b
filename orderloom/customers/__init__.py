"""Customer identity resolution across sources with inconsistent names and ids."""

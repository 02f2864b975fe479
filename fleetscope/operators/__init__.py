"""DataFrame operations shared across domains."""

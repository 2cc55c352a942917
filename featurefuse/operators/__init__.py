"""DataFrame transformations. They write only intermediate tables."""

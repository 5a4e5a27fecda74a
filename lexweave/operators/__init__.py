"""DataFrame transformations: relational operators and models."""

"""Column expressions for text, feature hashing and probabilities."""

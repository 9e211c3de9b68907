"""Column expressions for names, vectors and scores."""

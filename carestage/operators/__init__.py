"""carestage operators."""

"""carestage streaming."""

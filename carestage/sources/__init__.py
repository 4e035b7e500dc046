"""carestage sources."""

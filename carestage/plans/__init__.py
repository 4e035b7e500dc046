"""carestage plans."""

"""streaming of the aviary engine."""

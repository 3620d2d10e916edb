"""operators of the aviary engine."""

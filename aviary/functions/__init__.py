"""functions of the aviary engine."""

"""plans of the aviary engine."""

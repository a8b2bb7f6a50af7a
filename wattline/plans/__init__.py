"""Jobs that compose the operators over raw inputs and stored tables."""

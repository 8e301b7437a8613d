"""Jobs that validate staged rows against the constraints and append them to the app tables."""

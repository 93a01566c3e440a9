"""Jobs that process user ratings."""

"""Column expressions used by the operators: vectors, text cleaning and time."""

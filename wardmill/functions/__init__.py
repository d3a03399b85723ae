"""Column expressions: wall-clock arithmetic, text cleaning and classification rules."""

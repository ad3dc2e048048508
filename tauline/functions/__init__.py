"""Column expressions for text cleaning, CSV parsing, distributions and small matrices."""

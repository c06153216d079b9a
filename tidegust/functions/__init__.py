"""Column expressions: time bins, number parsing, exact sums and text rendering."""

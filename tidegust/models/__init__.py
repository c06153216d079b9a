"""Statistics and models fitted to sensor readings."""

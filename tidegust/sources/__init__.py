"""Sources and sinks: input tables, sensor readings, saved result pages and output tables."""

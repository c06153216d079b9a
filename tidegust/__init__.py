"""Tidegust detects events in weather and water sensor readings using Spark."""

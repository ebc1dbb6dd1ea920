"""Data sources and sinks: input tables, file stores, CSV files and stored tables."""

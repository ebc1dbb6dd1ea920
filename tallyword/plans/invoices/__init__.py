"""Jobs that process supplier invoice files."""

"""Jobs that process the rental listings change feed."""

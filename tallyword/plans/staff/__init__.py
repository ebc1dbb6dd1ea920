"""Jobs that load staff files into the employee table and compute salary metrics."""

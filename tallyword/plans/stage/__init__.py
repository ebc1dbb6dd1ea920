"""Jobs that operate on the entire file staging area."""

"""Table-level plans: writing, replacing, appending and merging tables."""

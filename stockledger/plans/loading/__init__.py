"""Jobs that load and refresh the warehouse."""

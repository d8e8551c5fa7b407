"""Jobs that validate the source and audit the warehouse."""

"""Jobs that produce the stock reports."""

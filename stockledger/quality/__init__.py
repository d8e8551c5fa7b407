"""Load validation checks and data quality audits of the loaded data."""

"""Model training and scoring jobs. These have no reference SQL definition."""

"""Models trained on the ledger. Feature engineering, training and scoring all run on Spark."""

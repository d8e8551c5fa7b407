"""Stock ledger jobs: balances, transfers and time in stock."""

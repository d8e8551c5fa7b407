"""DataFrame transformations for the stock ledger, its balances and its reports."""

"""Stock-control analyses built on the ledger: transit, availability, ageing, costs and sales."""

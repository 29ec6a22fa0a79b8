"""Writing tables: datasets, full-refresh loads and the load ledger."""

"""Statistical models trained on the ledger."""

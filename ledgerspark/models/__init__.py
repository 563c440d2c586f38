"""Models trained on ledger data for payment risk, categories, cash and counterparties."""

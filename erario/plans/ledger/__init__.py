"""The current-account ledger: due dates, balances, debts and audits."""

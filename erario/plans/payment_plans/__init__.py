"""Payment plan jobs: ledger credits, snapshot history and graph analysis."""

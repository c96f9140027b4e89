"""Read-only reports on customers, accounts, banks and portfolios."""

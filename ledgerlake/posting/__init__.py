"""Ledger posting jobs: transfers, balance updates, audit logging and revaluation."""

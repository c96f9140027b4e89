"""Constraint checks and reconciliations across ledger tables."""

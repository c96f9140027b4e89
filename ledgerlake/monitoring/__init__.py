"""Fraud and anomaly detectors over the transaction history."""

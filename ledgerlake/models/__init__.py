"""Scoring, segmentation and forecasting models trained on ledger data."""

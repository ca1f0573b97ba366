"""Forecasting and prediction models. Each is trained only on rows before its cutoff."""

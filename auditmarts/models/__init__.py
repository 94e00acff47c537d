"""Forecasting and scoring models trained on audit history."""

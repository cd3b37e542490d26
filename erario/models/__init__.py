"""Scoring and forecasting models. Each trains only on data available at its cutoff, to avoid data leakage."""

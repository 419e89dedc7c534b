"""Forecasting models that are shared by all tickers and trained across the cluster."""

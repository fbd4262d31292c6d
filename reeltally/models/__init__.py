"""Curve fitting, forecasting, imputation and clustering for daily revenue data."""

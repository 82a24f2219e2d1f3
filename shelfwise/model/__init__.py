"""Fitting and scoring of the factor model and its baselines."""

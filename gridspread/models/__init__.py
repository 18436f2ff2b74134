"""Fitted models: forecasts, classifiers, per-pair regressions and clusters."""

"""Growth features, cross-validation folds and baselines for multiple time series of any length and frequency."""

"""Models learned from telemetry: clusters, forecasts, classifiers and baselines."""

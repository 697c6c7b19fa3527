"""Statistical models and forecasts, fitted on the cluster."""

"""Models trained on tick data: classification, forecasting, clustering and anomaly detection."""

"""Models for forecasting, loss prediction, peer grouping, label classification and anomaly detection."""

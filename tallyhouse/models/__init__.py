"""Models trained on warehouse data for imputation, segmentation, recommendation, forecasting and anomaly detection."""

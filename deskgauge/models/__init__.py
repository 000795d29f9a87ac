"""ML models for classification, forecasting, segmentation, topic modelling and anomaly detection."""

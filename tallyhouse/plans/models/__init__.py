"""Models for churn, completion, forecasting, segmentation, recommendations and automated account detection."""

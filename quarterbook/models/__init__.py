"""Models trained on the filings: forecasting, classification, peer grouping and anomaly scoring."""

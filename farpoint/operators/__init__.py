"""DataFrame operators: features, clustering, scoring, anomaly flagging, data quality."""

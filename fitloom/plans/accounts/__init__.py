"""National accounts: ingestion, feature engineering, and forecasts of GDP and consumption growth."""

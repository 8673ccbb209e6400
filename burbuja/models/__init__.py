"""Statistical models trained on sales data."""

"""Analytics and data quality jobs for the stored catalog."""

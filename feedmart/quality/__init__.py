"""Data quality checks for feed deliveries and the tables loaded from them."""

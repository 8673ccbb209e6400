"""Data quality checks for the feeds, the dimensions and the stored sales."""

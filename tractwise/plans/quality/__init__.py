"""Data quality checks for invalid input, and for conflicts hidden or data dropped when building the datasets."""

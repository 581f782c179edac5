"""Statistical models fitted to the datasets."""

"""Statistical and machine learning models fitted to warehouse data."""

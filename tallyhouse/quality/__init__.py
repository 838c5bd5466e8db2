"""Data-quality checks. Each is a query that returns the rows violating it."""

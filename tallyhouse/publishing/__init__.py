"""Warehouse exports: CSV downloads and JSON datasets for a dashboard."""

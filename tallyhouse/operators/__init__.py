"""Reusable DataFrame transformations for loads, checks and reports."""

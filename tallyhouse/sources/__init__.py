"""Readers for source data from the publisher and the catalogue editors."""

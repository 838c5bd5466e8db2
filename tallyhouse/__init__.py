"""A Spark data warehouse for monthly statistics that are revised after publication."""

__version__ = "0.1.0"

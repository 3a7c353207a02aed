"""Change logs, keyed tables and tag statuses for toll and parking networks, on Spark."""

__version__ = "0.1.0"

"""Catalogue, store, refresh and monitor a statistics portal's time series on Spark."""

__version__ = "0.1.0"

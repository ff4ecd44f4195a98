"""Reconcile product, price and stock feeds with a shop's tables on Spark."""

__version__ = "0.1.0"

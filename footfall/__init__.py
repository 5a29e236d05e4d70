"""Spark data mining for business reviews, visits and ratings."""

__version__ = "0.1.0"

"""Customer-value analytics for fashion retail, built on Spark."""

__version__ = "0.1.0"

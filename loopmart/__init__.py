"""A Spark warehouse and analytics library for hourly freeway loop-detector readings."""

__version__ = "0.1.0"

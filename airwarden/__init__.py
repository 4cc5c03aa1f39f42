"""Threshold alerting and fleet analytics for temperature and humidity sensors, on Spark."""

__version__ = "0.1.0"

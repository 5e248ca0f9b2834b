"""Batch and streaming analytics for wearable motion sensors and weather stations, on Spark."""

__version__ = "0.2.0"

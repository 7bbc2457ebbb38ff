"""Treadline: driving features, usage classification and wear scoring for vehicle fleets, on Spark."""

__version__ = "0.1.0"

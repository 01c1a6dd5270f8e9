"""Collect, store and analyse the telemetry of a fleet of solar inverters with Spark."""

__version__ = "0.1.0"

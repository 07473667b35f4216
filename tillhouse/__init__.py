"""Tillhouse: a PySpark retail lakehouse that turns raw point-of-sale exports into reports and forecasts."""

__version__ = "0.1.0"

"""Forecasts and statistical models, fitted with Spark aggregations over all rows."""

"""Sales forecasting and customer targeting on Spark."""

__version__ = "0.1.0"

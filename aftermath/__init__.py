"""Security incident analytics on Spark: dashboards, risk profiles and resolution-time forecasts."""

__version__ = "0.1.0"

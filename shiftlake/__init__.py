"""A Spark data lake for the daily nurse staffing of care facilities."""

__version__ = "0.1.0"

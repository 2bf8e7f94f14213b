"""Staffing and census models. Spark aggregates the data; the driver collects only parameters."""

"""The data model: standardized staffing, the facility register, and fact and dimension tables."""

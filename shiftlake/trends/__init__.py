"""Staffing and census trends over time and across facilities, using deduplicated records."""

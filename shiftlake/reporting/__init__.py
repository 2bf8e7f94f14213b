"""KPIs built on the fact table: reporting views, the dashboard and its drill-downs."""

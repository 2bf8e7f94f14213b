"""Data quality checks: invalid records, suspect keys, gaps and duplicate registrations."""

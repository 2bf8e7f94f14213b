"""Batch jobs that write to the lake: ingestion, refresh, incremental merges and scheduled runs."""

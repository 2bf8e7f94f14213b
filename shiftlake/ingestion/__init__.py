"""Source file ingestion: change detection, content inspection and freshness monitoring."""

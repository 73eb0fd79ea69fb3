"""Table specifications, source feeds and table storage."""

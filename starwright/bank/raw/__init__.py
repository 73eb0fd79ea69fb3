"""The raw layer: feed and file ingestion, column staging, reference tables and sample data."""

"""Data quality audits, and reconciliation of overlapping feeds that have no shared key."""

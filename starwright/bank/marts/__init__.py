"""Data marts for analysts: denormalized events, periodic snapshots and accumulating snapshots."""

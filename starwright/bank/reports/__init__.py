"""Business reports computed from the latest version of each event."""

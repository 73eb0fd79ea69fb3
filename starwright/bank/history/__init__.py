"""Change history: source history tables, slowly changing dimensions and point-in-time lookups."""

"""Table maintenance for late-arriving facts, corrections and late-arriving dimension members."""

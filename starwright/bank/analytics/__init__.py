"""Graph analytics, approximate aggregates and ML models that enrich the star schema."""

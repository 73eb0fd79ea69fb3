"""Declarative star schema definitions and the generic warehouse jobs that load and query them."""

"""Schema-agnostic warehouse operators for DataFrames and stored tables."""

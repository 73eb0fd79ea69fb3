"""A sales star schema defined entirely in configuration, loaded by the same jobs as the bank's."""

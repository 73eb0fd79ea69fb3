"""Jobs for the bank's star schema: per-table loads, warehouse refreshes and failure recovery."""

"""Joins, windows, percentiles and graph traversals that stay exact under heavy data skew."""

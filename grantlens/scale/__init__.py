"""General-purpose DataFrame utilities for handling data skew."""

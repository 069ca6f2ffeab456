"""General-purpose DataFrame utilities that handle heavily skewed keys."""

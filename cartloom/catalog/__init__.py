"""Product catalog, category and co-purchase analytics."""

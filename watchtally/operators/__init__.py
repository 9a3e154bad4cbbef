"""DataFrame transformations for cleaning, enrichment and analytics."""

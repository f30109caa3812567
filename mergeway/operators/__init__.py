"""DataFrame operators: dedup, merge, patch, reshape, filters and links."""

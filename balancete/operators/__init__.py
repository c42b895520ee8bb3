"""DataFrame transformations. Each processes all companies and years at once."""

"""Statistical models over the catalog, the listings and the sales mart."""

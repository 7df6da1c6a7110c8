"""Extract product links and listings from stored shop pages."""

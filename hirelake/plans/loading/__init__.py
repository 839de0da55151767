"""Load the warehouse from API responses: crawl, parse, validate, assign keys and publish."""

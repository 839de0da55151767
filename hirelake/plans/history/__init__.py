"""Vacancy history and trends derived from the crawl feed."""

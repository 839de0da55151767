"""Crawl audits and data quality checks that run before and after a load."""

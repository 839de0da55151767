"""Vacancy text search: keyword matching, saved searches and relevance scoring."""

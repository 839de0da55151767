"""Data sources and sinks: table folders, API responses and the warehouse."""

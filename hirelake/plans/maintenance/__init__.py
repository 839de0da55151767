"""Warehouse maintenance: append, merge, delete, reset and reload preview."""

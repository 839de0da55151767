"""Batch jobs and reports, with one package per subject area.

Each package contains DataFrame transformations, a ``queries`` module that runs them on a
directory of tables, and a ``sql`` directory with equivalent SQL queries for the tests.
"""

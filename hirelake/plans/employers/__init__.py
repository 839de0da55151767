"""Employer selection and entity resolution."""

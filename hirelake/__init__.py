"""Job-market warehouse on PySpark: turns a job board's paginated JSON into salary reports."""

__version__ = "0.1.0"

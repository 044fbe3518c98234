"""Write, audit and publish payment transactions with Spark."""

__version__ = "0.1.0"

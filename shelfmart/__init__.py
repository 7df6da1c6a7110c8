"""A PySpark warehouse for online book-shop data, from stored pages to BI extracts."""

__version__ = "0.1.0"

"""Load, validate and query catalogues of controlled vocabularies with Apache Spark."""

__version__ = "0.1.0"

"""Paper recommendations from citations, abstracts and reading logs, on Apache Spark."""

__version__ = "0.1.0"

"""Count, curate, rank and draw knowledge graphs with Spark."""

__version__ = "0.1.0"

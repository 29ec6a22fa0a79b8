"""issue_mart: an issue tracker's relational tables turned into analytics-ready data on Spark."""

__version__ = "0.1.0"

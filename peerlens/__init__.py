"""Cost and utilization analytics for yearly health-care claims summaries, on Apache Spark."""

__version__ = "0.1.0"

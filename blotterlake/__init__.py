"""A Spark lakehouse for police occurrence reports, enriched with economic indicators by date."""

__version__ = "0.1.0"

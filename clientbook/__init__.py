"""Load, enrich, consolidate and query recurring client-portfolio reports on Spark."""

__version__ = "0.2.0"

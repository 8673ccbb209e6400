"""A Spark data warehouse for soft-drink sales: ingestion, cleansing, audits, reports and models."""

__version__ = "0.1.0"

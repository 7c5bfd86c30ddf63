"""tallyline: card-fraud scoring, customer lookups and workforce reporting as Spark jobs.

Every job is a function from DataFrames to DataFrames (``plans``), built from
column expressions (``functions``), reusable table operators (``operators``),
readers and writers (``sources``) and Structured Streaming jobs (``streaming``).
"""

__all__ = ["session", "tables"]

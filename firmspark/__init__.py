"""Spark jobs for building and maintaining company profiles at scale.

The library loads messy company lists, mines stored search hits, fetched
pages and model answers for addresses, headcounts and offerings, merges the
facts into one profile per website, repairs weak profiles and reports on
progress and data quality.  Every operator is a function from DataFrames to
DataFrames; network calls stay outside and are represented by request and
response tables.
"""

__all__ = ["session"]

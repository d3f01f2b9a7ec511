"""sitelens: restaurant site-selection analytics on Spark.

The package turns raw business listings, licence registers and review text
into a scored table of places, trains and compares regression and clustering
models with MLlib, and ranks existing places and candidate sites.  Every
operator is a ``DataFrame -> DataFrame`` function or a ``Column`` builder so
that Catalyst plans the whole flow; Python only runs where a model must.
"""

__all__ = ["functions", "operators", "sources", "ml", "plans", "streaming"]

"""Match-history analytics on Spark.

Typed and raw match records of a five-versus-five team game are loaded into
DataFrames; hero, account, lineup and data-quality statistics are computed
with built-in Spark expressions; the raw archive and the landed API pages are
re-archived, merged into a typed store, or processed incrementally with
Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

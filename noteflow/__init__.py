"""Route tagged notes through a partitioned message log, and analyse that log, with Spark.

The package is a set of ``DataFrame -> DataFrame`` transforms built from Spark's
built-in expressions, grouped as:

* ``noteflow.functions``  column expressions: hashtag parsing, strict note decoding,
  Markdown rendering, UTC time helpers, key hashing.
* ``noteflow.operators``  table operators: task state, note building, decoding,
  routing, log maintenance (retention, compaction, partitioning), monitoring
  (offsets, lag, delivery audits) and traffic analytics.
* ``noteflow.sources``    readers with fixed schemas and the writers of the log,
  notebooks, completions and dead letters.
* ``noteflow.plans``      whole jobs over a folder of tables, each a function of
  ``(spark, root)`` that returns a DataFrame.
* ``noteflow.streaming``  the same jobs as Structured Streaming queries.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

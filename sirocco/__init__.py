"""sirocco: Spark jobs that turn landed JSON documents of a mobile operator's
payment app and point-of-sale app into validated, analysis-ready tables.

Layout:
  functions/  Column-level helpers: JSON field access and truthiness, event-time
              parsing and local-time conversion, rule-based validation.
  sources/    Landed document tables, file acceptance, raw typed staging.
  operators/  One transform per source collection, the seller hierarchy,
              price intervals and data-quality operators.
  plans/      Named jobs of (spark, data_dir) that return a DataFrame.
  sinks/      Table layouts and writers (partitioned, bucketed, JSON batches).
  streaming/  The same transforms driven by Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming"]

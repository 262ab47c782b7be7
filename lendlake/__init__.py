"""lendlake: credit-risk analytics and lending decisions on Apache Spark.

The package turns raw loan records into typed features, estimates each loan's
probability of default with Spark MLlib, chooses which loans to fund under a
capital budget, a portfolio risk ceiling and a small-business (MSME) quota, and
serves the decisions and portfolio reports as DataFrames.

Layout:

- ``functions``: column expressions (parsing, encodings, money, formatting).
- ``operators``: reusable DataFrame operators (deduplication, distributed
  running totals, hash sampling, decision tables).
- ``sources``: table readers, the versioned table store and the CSV extract
  parser.
- ``plans``: the jobs themselves (features, candidates, risk model,
  selection, reports, end-to-end run).
- ``streaming``: Structured Streaming versions of ingest and feature refresh.
- ``jobs``: one function per named job, taking ``(spark, folder)``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs", "params"]

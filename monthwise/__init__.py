"""monthwise: monthly labour-market indicator analytics on Spark.

Raw long-form feed cells (one row per delivered CSV cell, all text) are
cleaned into a checked star schema of area, industry, education and age
dimensions with monthly facts; indicator analytics, cross-fact
reconciliation, data-quality reports, streaming upkeep and a Spark ML
feature mart run on top of it.

Sub-packages:
  functions  column expressions (period, label, number parsing, bands)
  operators  reusable DataFrame operators (latest delivery wins, prior year,
             shares, concentration, exact row positions, top-k)
  sources    table access and CSV readers for wide statistical exports
  plans      the named jobs: cells, dimensions, facts, indicators,
             reconciliation, quality, load, ML, time series
  streaming  Structured Streaming upkeep jobs
"""

__version__ = "0.1.0"

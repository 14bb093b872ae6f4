"""furrow: produce sourcing and food-share analytics on Spark DataFrames.

The library answers a food hub's recurring questions about produce: when an
item is available, which farms offer and supply it, how its wholesale price
ranges, what the web store sold and which share groups received it.  Every
query reads the hub's tables with fixed column types and returns a Spark
DataFrame built from built-in expressions, so the same code runs on a laptop
or on a cluster.

Modules:

* ``furrow.sources``   - typed table readers and raw offer-sheet scans
* ``furrow.functions`` - column expressions (strict sums, rounding, labels)
* ``furrow.operators`` - building blocks: snapshots, offers, weeks, lookups,
  totals, shares, prices, sales, reshaping
* ``furrow.plans``     - end-to-end views and the jobs that write them
* ``furrow.streaming`` - the offer archive read as a stream
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

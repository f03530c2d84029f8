"""tickerlens: distributed analytics over daily stock price history on Apache Spark.

The library cleans and joins raw price and company tables, profiles them, and
computes three families of reports as Spark DataFrame plans:

* per ticker and year price statistics (:mod:`tickerlens.operators.tickers`),
* per industry and year change with best and most-traded tickers
  (:mod:`tickerlens.operators.industries`),
* groups of industries (or tickers) whose yearly changes matched over
  consecutive years (:mod:`tickerlens.operators.trends`).

Every operator is a pure ``DataFrame -> DataFrame`` function built from Spark's
public API; entry points that read inputs and write outputs live in
:mod:`tickerlens.plans`, streaming variants in :mod:`tickerlens.streaming`.
"""

__version__ = "0.1.0"

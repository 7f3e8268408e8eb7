"""ledgerlens: retail transaction analytics on Apache Spark.

The package cleans raw invoice lines with an audit trail, nets refunds against
purchases, builds per-customer recency / frequency / monetary (RFM) features,
profiles sales by time, product and market, clusters customers and assigns
Gold / Silver / Bronze value tiers. Every step is a ``DataFrame -> DataFrame``
function so that Catalyst plans the whole job and the work spreads over the
cluster.

Sub-packages:

* ``sources``   - readers for till exports, spreadsheet uploads and the CSV line
  feed, plus the Parquet / CSV / JSON sinks.
* ``functions`` - shared column helpers: half-even rounding, exact distributed
  ranks and quantiles, equal-width binning.
* ``operators`` - the analyses themselves (cleaning, RFM, scoring, profiling,
  diagnostics, clustering, validity metrics, segments).
* ``plans``     - end-to-end jobs that compose operators over a table folder.
* ``streaming`` - Structured Streaming versions of ingest, RFM upkeep and the
  cleaning audit over the line feed.
"""

__version__ = "0.1.0"

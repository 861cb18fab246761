"""Review analytics on Spark.

Loads raw product-review records (delimited text or a table of text
columns), types and validates them once, derives helpfulness and a
rating-based sentiment label, and answers the review questions -- rating
mix, verified against unverified purchases, helpfulness, monthly trends,
most-reviewed products -- as lazy DataFrame transformations that Catalyst
plans and runs on the cluster.

Modules:

* ``reviewlens.schema``     -- column names and types
* ``reviewlens.functions``  -- column expressions (parsing, hashing, means)
* ``reviewlens.sources``    -- readers and writers (tables, TSV, CSV, feed lines)
* ``reviewlens.operators``  -- DataFrame -> DataFrame steps and reports
* ``reviewlens.plans``      -- whole jobs and table-level entry points
* ``reviewlens.streaming``  -- Structured Streaming ingest and running reports
"""

from reviewlens.operators.cleaning import clean_reviews

__all__ = ["clean_reviews"]

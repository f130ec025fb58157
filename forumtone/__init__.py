"""Sentiment analytics over forum comments on news stories, built on Spark.

The package cleans comment bodies into phrase-aware n-gram terms with native
Spark SQL expressions, trains positive and negative stance classifiers with
Spark ML, scores a whole corpus in one pass and reports sentiment shares by
day, state, comment score and story score.

Subpackages:

* ``sources``    -- readers and writers: JSON-lines dumps, label CSVs, Parquet
                    staging, catalog tables, report CSVs.
* ``functions``  -- column expressions: text cleaning, n-grams, hashing buckets,
                    and SQL session functions.
* ``operators``  -- DataFrame-to-DataFrame relational steps: versions, filters,
                    joins, shares, audits.
* ``plans``      -- multi-step jobs: training, scoring, reports, and the
                    table-folder entry points.
* ``streaming``  -- Structured Streaming ingestion, scoring and daily shares.
"""

__version__ = "0.1.0"

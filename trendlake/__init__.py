"""trendlake: a Spark-native pipeline for daily trending-video snapshots.

Raw CSV lines and fetched JSON documents are conformed into one typed snapshot
schema, cleaned and deduplicated into a silver table, checked for quality and,
when the checks pass, aggregated into gold tables for SQL users. Every step is a
DataFrame-to-DataFrame function, so Catalyst plans the whole flow.

Layout:

- ``functions``: column-expression builders (parsing, exact percentages).
- ``sources`` / ``sinks``: table, CSV and JSON readers; partitioned writers and
  catalog registration.
- ``operators``: conform, clean, deduplicate, categories, gold, quality,
  analytics and raw-data reports.
- ``plans``: whole jobs (raw to silver, categories, gated gold publish, merges,
  backfills, the daily run).
- ``streaming``: Structured Streaming versions of the incremental jobs.
- ``queries``: one function per named query, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"

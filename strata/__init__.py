"""strata: layered preparation of country-by-year health indicators on Spark.

Landing files are ingested into raw (bronze) tables with Structured Streaming,
cleaned and reshaped into curated (silver) Parquet tables kept current by keyed
upserts, and published as analysis-ready (gold) tables. Every operator is a
plain ``DataFrame -> DataFrame`` function built from Spark's own column
expressions, so Catalyst can push filters into scans, prune columns and keep the
work inside whole-stage code generation.

Subpackages:

- ``strata.functions``: column expressions (lenient casts, year tokens, JSON
  payload schemas, literal pattern tests).
- ``strata.operators``: frame operators (filters, projections, nested unpacking,
  joins, pivots, latest-per-key, keyed merges).
- ``strata.sources``: batch and streaming readers for landing files and tables.
- ``strata.streaming``: incremental loads, per-batch upserts and stream monitors.
- ``strata.plans``: the health-indicator domain (cleaning rules, gold panels,
  stage functions, analyses and audits).
- ``strata.tables``: table specifications, creation, registration, upsert and
  replacement on Parquet.
- ``strata.jobs``: one ready-to-run job per named result, taking a session and
  the folder that holds the landing tables.
"""

__version__ = "0.1.0"

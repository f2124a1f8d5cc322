"""millrace: batch ETL and data-quality operators on Apache Spark.

Ingest CSV, JSON API and database extracts into a date-partitioned Parquet
landing zone; cleanse and deduplicate; build a star-schema fact and daily
aggregates; check tables with rule suites; reconcile sources with targets;
and publish only when the checks pass. Every operator is a DataFrame
transform, and every report is a DataFrame.
"""

"""starloom: load flat pet-shop sales records into a star schema with Spark.

The library reads sales as CSV files or as JSON messages on a topic, types and
keys every record with built-in Spark expressions, and keeps six dimension
tables and one fact table current with deterministic last-write-wins upserts.
The same column expressions serve batch jobs, Structured Streaming loads and
the reports and audits that run over the loaded star.
"""

__all__ = ["fields"]

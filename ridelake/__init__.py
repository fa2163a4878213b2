"""ridelake: taxi-trip analytics on Spark.

Ingest raw trip extracts, API pages and captured message topics; conform and
deduplicate them into a star schema; check data quality; publish revenue and
usage reports; and window event streams with watermarks and keyed sinks.
Every job is a DataFrame plan that Catalyst optimises and Spark distributes.
"""

__version__ = "0.1.0"

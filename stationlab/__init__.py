"""Weather-station archive analytics on Spark.

Readers for yearly reading files and fixed-width metadata, operators for
enrichment, census counts, reading statistics and great-circle distances,
and jobs that ingest, export and keep current tables.
"""

__version__ = "0.1.0"

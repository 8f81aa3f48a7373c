"""pagemill: stored web pages to clean records and analytics, on Spark.

Input is a log of fetched pages (``fetch_log``) plus a few small side tables.
Output is typed housing sale and rental records, price analytics, an enriched
TV-title catalogue, image plans and rendered HTML documents.  Every job is a
Spark DataFrame plan; pages are parsed once per job inside Arrow batches and
everything else runs as native Spark expressions, joins, aggregates and
windows.
"""

__version__ = "0.1.0"

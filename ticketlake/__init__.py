"""ticketlake: a Spark-native support-ticket warehouse.

The package turns raw intake tables (ticket deliveries, status pushes,
interactions, mailbox messages, directories and reference vocabularies) into a
dimensional warehouse, enriches tickets with language, sentiment, tags and
trained classifiers, checks data quality, and reports on volume, workload,
resolution time and SLA compliance.

Layout:

- ``functions``: column expressions (white space, tokens, time spans, rounding).
- ``sources``: readers with declared schemas, file formats, mail parsing.
- ``operators``: DataFrame-to-DataFrame steps (deduplication, lifecycle,
  dimensions, text, quality, inference, models).
- ``plans``: named jobs that take ``(spark, raw_dir)`` and return a DataFrame.
- ``streaming``: Structured Streaming versions of the intake jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

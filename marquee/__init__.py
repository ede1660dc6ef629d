"""marquee: rating analytics, data movement, web-log and text streams on Spark.

Every job is a plain function that builds a DataFrame plan; Catalyst and AQE
choose the physical strategy. Subpackages:

- ``functions``: column expressions (parsing, text, dates, log lines).
- ``operators``: reusable DataFrame transforms (aggregates, keyed tables,
  sliding windows, ranking, recommendation).
- ``sources``: files, catalog tables, JDBC databases and document stores.
- ``plans``: the end-to-end jobs, each taking ``(spark, data_dir)``.
- ``streaming``: Structured Streaming jobs over spooled files.
"""

__version__ = "0.1.0"

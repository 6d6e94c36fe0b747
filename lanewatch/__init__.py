"""Per-lane traffic and pollution analytics on Spark.

Vehicle position and emission readings arrive as JSON message records or as
`;`-separated CSV export lines. This package types and cleans them, and
aggregates them per road lane over tumbling and sliding event-time windows:
pollution means and totals, distinct vehicles and reading counts. The same
DataFrame transformations serve batch jobs and Structured Streaming jobs.

Layout:

* ``schemas``    -- the two reading feeds, the message layout and result tables
* ``session``    -- session settings and the shared work folder
* ``functions``  -- column-level building blocks (decoding, typing, windows)
* ``operators``  -- DataFrame -> DataFrame operators (filters, aggregates, ...)
* ``sources``    -- message topics (Kafka or a parquet topic folder), CSV traces
* ``sinks``      -- keyed result tables
* ``streaming``  -- the two streaming profiles and their jobs
* ``plans``      -- named end-to-end queries taking ``(spark, tables_dir)``
* ``cli``        -- ``python -m lanewatch`` runs any of those queries
"""

__all__ = ["schemas", "session"]

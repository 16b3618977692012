"""gridwatch: plant and device telemetry analytics on Spark.

The package turns raw telemetry (JSON metric messages from a log, SCADA
batches from a message bus, wide device records and stored partial
summaries) into mergeable per-series statistics, current-state tables and
day-partitioned history. Every operator is a ``DataFrame -> DataFrame``
function built from Spark's DataFrame API, so the same code serves stored
tables and Structured Streaming queries.

Layout:

* ``sources``   - declared-schema readers for tables, files and streams
* ``functions`` - column expressions (time parsing, JSON numbers, text)
* ``operators`` - whole-table transforms and aggregations
* ``sinks``     - writers: appends, day partitions, keyed upserts, exports
* ``streaming`` - event-time acceptance, panes and streaming jobs
* ``plans``     - end-to-end jobs, one function per named query
"""

__version__ = "0.1.0"

"""eventlens: event analytics on Spark DataFrames and Structured Streaming.

The library turns raw clickstream, web-log, login, order and payment events
into windowed counts, per-window leaderboards, unique-visitor counts, alerts
and stream-to-stream reconciliations.  Every operator is a plain
``DataFrame -> DataFrame`` function, so Catalyst plans the work and the same
code serves batch backfills and continuous streams.

Layout:

* ``eventlens.functions`` -- column expressions (time arithmetic, line
  parsing, tokenising, the bitmap offset hash).
* ``eventlens.operators`` -- reusable DataFrame operators (window counts,
  ranking, joins, keyed event-sequence patterns, visitor counts).
* ``eventlens.sources`` -- table, topic and text readers and result sinks.
* ``eventlens.streaming`` -- checkpointed Structured Streaming jobs.
* ``eventlens.plans`` -- the named jobs, each a function of
  ``(spark, folder)`` that reads the event tables in ``folder``.
"""

__version__ = "0.1.0"

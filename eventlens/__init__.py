"""eventlens: keyed event-stream analytics on Spark DataFrames.

The library offers composable ``DataFrame -> DataFrame`` functions for tables
and Structured Streaming: text counts, running and tumbling-window aggregates,
interval, window and control-stream joins, watermark audits and late-data
routing, timer-driven alerts, and event-sequence matching with timeouts.

Layout:

* ``sources``   typed table readers, de-duplication, line parsers, file streams
* ``functions`` column expressions (word splitting, strict integer parsing, times)
* ``operators`` the operators themselves, written on DataFrames
* ``plans``     ready-made jobs over the sensor, tick, text, action, login and
                order tables, each a function of ``(spark, base_dir)``
* ``streaming`` Structured Streaming forms with checkpoints and idempotent sinks
"""

__version__ = "0.1.0"

"""clickrelay: clickstream analytics and record delivery on Spark DataFrames.

The library turns message envelopes (topic, partition, offset, timestamp, key,
value) into click totals, word counts, goal-funnel statuses, wide-column cells
and search documents.  Every operator is a ``DataFrame -> DataFrame`` function
so that the same code serves batch tables and Structured Streaming queries.

Layout:

* ``clickrelay.sources``   -- envelope tables, topic streams, Avro and JSON ingest,
  goal catalog and field specs.
* ``clickrelay.functions`` -- column expressions: cell byte encodings, row keys,
  UTC time text, dated index names, tokenising.
* ``clickrelay.operators`` -- table transforms: click parsing and windows, word
  counts, funnels, routing, cells and documents.
* ``clickrelay.sinks``     -- batch-log writers, upsert resolution and error policies.
* ``clickrelay.streaming`` -- long-running jobs with checkpoints.
* ``clickrelay.plans``     -- ready-made jobs over a folder of envelope tables.
"""

__all__ = ["session"]

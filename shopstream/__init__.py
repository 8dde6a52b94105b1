"""Real-time shop analytics on Spark.

The package turns app logs and database change records into the figures a shop
dashboard needs: daily active devices, hourly revenue against the day before,
coupon-abuse alerts over sliding windows, a sale-detail table joined from
orders, order lines and users, and keyword search over sales.

Layout:

* ``functions`` - column expressions (time keys, strict parsing, masking,
  tokenizing, percentages) shared by every job.
* ``sources`` - fixed input schemas, batch and stream readers, topic and table
  sinks with idempotent upserts.
* ``operators`` - ``DataFrame -> DataFrame`` transformations, the same code for
  batch and streaming inputs.
* ``plans`` - named batch queries that read the input tables from a folder and
  return a result ``DataFrame``.
* ``streaming`` - Structured Streaming jobs with checkpoints and upserting
  sinks, plus replay helpers that run a job to completion.
"""

__version__ = "0.1.0"

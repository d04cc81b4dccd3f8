"""revsieve: curate product-review exports into labelled training data on Apache Spark.

The library is a set of small, composable pieces:

* ``revsieve.functions`` - ``Column -> Column`` expressions (text cleaning, rating
  parsing, tokenising, quality flags).  All built from native Spark SQL functions.
* ``revsieve.operators`` - ``DataFrame -> DataFrame`` steps (format filters, NULL
  handling, lock-step unpacking of packed review lists, de-duplication, profiles
  and reports, approximate sketches, the curated upsert).
* ``revsieve.sources`` - landing-zone listing rules, the ingest log, CSV export
  reading and lossless CSV writing.
* ``revsieve.plans`` - the end-to-end jobs (basic and full clean stages, the
  labelled-reviews job, the training-pairs job, backfills and reports), each a
  function of ``(spark, tables_dir)``.
* ``revsieve.streaming`` - Structured Streaming jobs that run the same plans as
  export files land.
"""

__version__ = "0.1.0"

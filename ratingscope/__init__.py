"""ratingscope: review and rating analytics on Spark DataFrames.

The package is organised by role:

* ``sources``   – typed table readers, delimited text readers and writers,
  inbound feed parsing and keyed (primary-key) tables.
* ``functions`` – column expressions (address parsing, text rendering,
  dense-vector arithmetic).
* ``operators`` – reusable DataFrame operators (averages, top-k, first
  record per key, cogroups, approximate sketches, pair counting).
* ``plans``     – the end-to-end jobs; each takes ``(spark, data_dir)``
  plus keyword parameters and returns a DataFrame.
* ``streaming`` – Structured Streaming jobs with checkpointed progress.
"""

__version__ = "0.1.0"

"""Ready-made jobs over a folder of survey tables.

Each job is a function ``(spark, folder) -> DataFrame`` that reads the
tables it needs from ``folder`` (``survey_train``, ``survey_val``,
``survey_feed`` and ``field_catalog`` as Parquet) and returns its result
lazily.  Where a job's result can also be stated in plain SQL, that SQL sits
next to it as a module constant; the tests run it in DuckDB and compare.
"""

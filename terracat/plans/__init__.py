"""Named jobs: each binds operators to catalog tables and fixed parameters.

A job is a function ``job(spark, base)`` that reads the tables under the
folder ``base`` and returns the result DataFrame without running it. Where a
job's result can be stated in SQL, a constant named ``<JOB>_SQL`` beside it
states it for DuckDB over the same tables (views named after the tables); the
test-suite compares the two.
"""

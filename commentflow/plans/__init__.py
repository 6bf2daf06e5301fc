"""End-to-end jobs over a folder of Parquet tables.

Each job is a function ``job(spark, folder) -> DataFrame`` that reads the
tables it needs from ``folder`` and returns its result lazily (jobs that
train models or run streams do that work before returning).  Where a job's
result can be stated in SQL, the module holds that SQL as a constant named
for what it computes; the tests compare the two.
"""

"""Shared work folder and lookup tables."""

from pyspark.sql import functions as F

from commentflow.session import broadcast_lookup, run_dir, work_dir


def test_work_dir_is_the_checkpoint_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert work_dir(spark).split(":", 1)[-1].startswith(configured.split(":", 1)[-1])
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(work_dir(spark))


def test_lookup_is_written_once_and_broadcast(spark):
    big = spark.range(10_000).withColumn("k", F.col("id") % 10)
    small = spark.range(10).select(F.col("id").alias("k"), F.timestamp_seconds("id").alias("at"))
    joined = big.join(broadcast_lookup(small), "k")
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.where(F.unix_seconds("at") == F.col("k")).count() == 10_000

"""Session helpers: the shared work folder and tables kept there."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the folder named by ``spark.checkpoint.dir`` (or one already set on
    the SparkContext).  On a local master with none set, a folder is created
    under the local temporary directory, since there is only one machine; on a
    cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="commentflow-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder under the work folder for one run of ``job``."""
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used for small summaries and for inputs that several later jobs re-read,
    so a lost executor recomputes from the written copy, not from the scan.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_lookup(small: DataFrame) -> DataFrame:
    """Write a lookup table once and broadcast it from there.

    Only for tables whose size has a bound whatever the data's size: a row per
    class, training set, model version or vocabulary term.  Others are joined
    plainly, so that Spark picks the strategy by their measured size."""
    return F.broadcast(materialize(small))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that Spark uses for it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)

"""Session settings and the shared scratch folder."""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; a cluster deployment passes its own
# shuffle-partition count and memory sizes on top of these.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "likewise", extra: dict | None = None) -> SparkSession:
    """A session with the library's defaults; used by the command line and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


#: Spark deletes a query's shuffle files when it ends, not only once the driver's JVM collects its garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that cut lineage or keep streaming progress write below it, so it
    must be a folder every executor can reach. Raises when none is set.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (or "
            "SparkContext.setCheckpointDir) to a folder shared by all executors")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint root.

    All folders of one Spark application lie in one folder named for it, which may go once it has ended.
    """
    return f"{checkpoint_root(spark)}/likewise/{spark.sparkContext.applicationId}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` once as a parquet table under the shared checkpoint folder and read it back.

    Used where one derived frame feeds several branches of a plan (for example
    both sides of a self-join): every branch reads the written copy instead of
    recomputing it, the plan above it starts from files (lineage cut), and a
    lost executor recomputes nothing upstream of it. The table is written in
    one pass, unlike ``checkpoint()``, which evaluates its input twice unless
    it is cached. What was shuffled to make it goes at once, so a job of several
    steps needs the disk of its largest step, not of all together.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.parquet(path)


def release_finished(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of RDD jobs, such as model fits, that nothing refers to any more.

    It does so when the driver's JVM collects its garbage, which may be long after the disks are full.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()

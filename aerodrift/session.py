"""SparkSession helpers shared by jobs, tests and the command line."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Rows that one task sorts or groups in memory at a time; a few hundred MB for
# the sample tables, whatever the size of the fleet.
TASK_ROWS = 200_000

# Settings every job relies on: timestamps are naive (timestamp_ntz) and all
# arithmetic on them is zone-free, but parsing and display use UTC so results
# do not depend on the machine's zone.  GBK recorder files need the legacy
# Java charsets, and malformed bytes decode to U+FFFD instead of failing.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Lookup tables (limits, percentiles, scalers: one row per aircraft or
    # flight) are joined without hints.  AQE measures each one after its
    # aggregation and broadcasts it only under this size; a larger one keeps
    # the shuffle join.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "aerodrift",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings of REQUIRED_CONF."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value
    return spark.conf.get("spark.checkpoint.dir", None)


def scratch_folder(spark: SparkSession) -> str:
    """A new folder name that every executor can reach.

    It lies in the configured checkpoint folder.  Without one, a local session
    uses the machine's temporary folder, and a cluster has no such place.
    """
    base = checkpoint_dir(spark)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local[") and master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.gettempdir()
    return f"{base.rstrip('/')}/scratch-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """df written to the scratch folder and read back, for a table that is read more than once.

    Later steps read only the columns they need, and a lost executor reads the
    files again instead of repeating the work.  Nothing stays cached.
    """
    path = scratch_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """df shuffled by the keys into so many partitions that each holds about TASK_ROWS rows.

    The number follows from the row count, so a task's memory doesn't grow with
    the table.  Rows of equal keys stay together.
    """
    least = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(least, -(-df.count() // TASK_ROWS)), *keys)

"""The maintenance log of airspeed-related defects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerodrift.sources.extracts import normalise_asset


def clean_fault_log(log: DataFrame) -> DataFrame:
    """One row per fault: re-reports (same aircraft, time and text) collapse.

    The surviving row is the earliest report (then the lowest fault_id);
    report_count says how many rows were merged.  A NULL fault_ts is kept and
    groups with other NULLs of the same aircraft and text.
    """
    keyed = log.withColumn("asset_id", normalise_asset(F.col("registration")))
    first = F.min(F.struct("reported_at", "fault_id", "ata_chapter"))
    return (keyed.groupBy("asset_id", "fault_ts", "description")
            .agg(first.alias("_f"), F.count(F.lit(1)).cast("int").alias("report_count"))
            .select(F.col("_f.fault_id").alias("fault_id"), "asset_id", "fault_ts",
                    F.col("_f.reported_at").alias("reported_at"),
                    F.col("_f.ata_chapter").alias("ata_chapter"), "description", "report_count"))

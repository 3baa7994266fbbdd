"""Stored cruise extracts -> one repaired, ordered disagreement timeline.

An extract is one flight's cruise stretch written by the extractor: one row
per sample with the time of day on a dummy date and the captain/first-officer
airspeed disagreement.  The timeline gives every sample its real timestamp
(take-off date from the file name, plus a day per midnight wrap) and its
position among all samples of its aircraft.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerodrift.functions.timecols import (date_at_seconds, last_token, parse_yyyymmdd,
                                          time_of_day_seconds)
from aerodrift.operators.ordering import with_asset_ordinal
from aerodrift.session import spread

HALF_DAY_SECONDS = 43_200


def normalise_asset(col):
    """Aircraft key: the registration or folder, trimmed and upper-cased."""
    return F.upper(F.trim(col))


def parsed_extract_samples(extracts: DataFrame) -> DataFrame:
    """Extract rows with repaired timestamps; copies count once.

    Returns asset_id, flight_id, row_idx, ts, value and stamp.  Rows whose time does not parse are dropped; midnight wraps are
    counted over the parsed rows of the flight in row order, a wrap being a
    fall of the clock by more than 12 hours.
    """
    # Copies are whole-row repeats, so a hash distinct over the used columns
    # removes them; partitioning by flight first lets the distinct and the
    # per-flight window below share a single exchange.
    rows = extracts.select(normalise_asset(F.col("folder")).alias("asset_id"), F.col("file_name").alias("flight_id"),
                           F.col("row_no").alias("row_idx"), "stamp", "ias_diff")
    rows = spread(rows, "asset_id", "flight_id").distinct()
    rows = (rows
            .withColumn("_day", parse_yyyymmdd(F.col("flight_id")))
            .withColumn("_tod", time_of_day_seconds(last_token(F.col("stamp")))))
    # Unparsed rows stay until after the window (a wrap compares with the
    # last parsed time before the row) and are dropped above it, so the
    # filter reads the computed column instead of re-parsing the stamp.
    flight = Window.partitionBy("asset_id", "flight_id").orderBy("row_idx")
    prev = F.last("_tod", ignorenulls=True).over(flight.rowsBetween(Window.unboundedPreceding, -1))
    wrap = (prev - F.col("_tod") > HALF_DAY_SECONDS).cast("int")
    rows = rows.withColumn("_wrap", F.coalesce(wrap, F.lit(0)))
    rows = rows.withColumn("_wraps", F.sum("_wrap").over(
        flight.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    rows = rows.where(F.col("_tod").isNotNull())
    ts = date_at_seconds(F.date_add("_day", F.col("_wraps").cast("int")), F.col("_tod"))
    return (rows.withColumn("ts", ts)
            .withColumn("value", F.col("ias_diff"))
            .drop("_day", "_tod", "_wrap", "_wraps"))


def asset_timeline(extracts: DataFrame, with_ordinal: bool = True) -> DataFrame:
    """One row per usable sample: asset_id, flight_id, row_idx, ts, value, ord.

    ord is the 1-based position of the sample within its aircraft ordered by
    (ts, flight_id, row_idx).  It is computed per time chunk and shifted by
    the counts of earlier chunks, so no task ever holds a whole aircraft.
    """
    samples = (parsed_extract_samples(extracts)
               .where(F.col("ts").isNotNull() & F.col("value").isNotNull())
               .select("asset_id", "flight_id", "row_idx", "ts", "value"))
    if not with_ordinal:
        return samples
    return with_asset_ordinal(samples).select(
        "asset_id", "flight_id", "row_idx", "ts", "value", "ord")

"""Helpers the corpus operators share: scratch tables, row keys and text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerodrift.session import scratch_folder

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """df written to the shared scratch folder and read back.

    Cuts the lineage: later steps and lost executors read the files again
    instead of repeating the work.
    """
    path = scratch_folder(df.sparkSession)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The runs of characters between ASCII white space; none for null."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return (F.when(F.length(trimmed) > 0, F.split(trimmed, SPACE_RUN))
            .otherwise(F.array().cast("array<string>")))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case and every other character as it is.

    lower() does just that unless the text holds capitals outside ASCII,
    which only the slower character-by-character translation leaves alone.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    foreign = r"[\P{ASCII}&&[\p{javaUpperCase}\p{javaTitleCase}]]"
    return (F.when(text.rlike(foreign), F.translate(text, capitals, capitals.lower()))
            .otherwise(F.lower(text)))


def running_sums(df: DataFrame, queue: list[str], part: str, order: list[str], **sums: Column) -> DataFrame:
    """Add one column per entry of `sums`: its sum over the rows before each row of the queue.

    A queue is summed in parts (column `part`, in its order), and the parts'
    totals are summed on their own, so no task holds a whole queue.  Queue and
    part columns must not be null.
    """
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    inside = before(Window.partitionBy(*queue, part).orderBy(*order))
    earlier = before(Window.partitionBy(*(queue or [F.lit(0)])).orderBy(part))
    bases = df.groupBy(*queue, part).agg(*[F.sum(c).alias(f"_{n}") for n, c in sums.items()])
    bases = bases.select(*queue, part, *[F.coalesce(F.sum(f"_{n}").over(earlier), F.lit(0)).alias(f"_{n}") for n in sums])
    inner = {n: F.coalesce(F.sum(c).over(inside), F.lit(0)) for n, c in sums.items()}
    return (df.withColumns(inner).join(bases, [*queue, part])
            .withColumns({n: F.col(n) + F.col(f"_{n}") for n in sums}).drop(*[f"_{n}" for n in sums]))

"""Folders of raw recorder CSV files, read as the delivery and line tables of the recorder jobs."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_recorder_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(files, lines) of all files below folder, whose first level is the aircraft.

    Lines are the bytes between newlines, numbered from 1 by their position in
    the file.  A file's path is its file_id.  One task holds a whole file, which
    is one flight.
    """
    stored = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    root = re.sub(r"^[A-Za-z0-9]+:(//[^/]*)?(?=/)", "", folder).rstrip("/") + "/"
    parts = F.split(F.substring("path", F.instr("path", root) + len(root), F.length("path")), "/")
    files = stored.select(
        F.col("path").alias("file_id"), F.when(F.size(parts) > 1, parts[0]).alias("folder"),
        F.element_at(parts, -1).alias("file_name"), F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        F.col("length").alias("size_bytes"))
    # Latin-1 maps every byte to one character and back, whatever the file's encoding.
    text = F.regexp_replace(F.decode("content", "ISO-8859-1"), r"\n\z", "")
    lines = stored.select(F.col("path").alias("file_id"), F.posexplode(F.split(text, "\n")).alias("at", "text"))
    return files, lines.select("file_id", (F.col("at") + 1).alias("line_no"),
                               F.encode("text", "ISO-8859-1").alias("line"))

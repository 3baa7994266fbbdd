"""Access to stored tables: the Parquet tables of a data folder, header CSV
tables, and result tables written back as Parquet or CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerodrift.session import configure


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` stored as `<data_dir>/<name>.parquet`."""
    configure(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def channel_names(columns: str | list[str]) -> list[str]:
    """A column list given directly or as comma-separated text, names trimmed."""
    names = columns.split(",") if isinstance(columns, str) else list(columns)
    return [n.strip() for n in names if n.strip()]


def read_csv_table(spark: SparkSession, path: str, schema: StructType | str | None = None,
                   columns: str | list[str] | None = None, encoding: str = "UTF-8") -> DataFrame:
    """Read header CSV files (one file, a folder or a glob) as one table.

    With a schema the cells are typed as they are parsed and a cell that does
    not parse becomes NULL; without one every column is a string.  `columns`
    keeps only the named columns, in that order; a name the files lack fails
    the read.  `source_file` names the file each row came from.
    """
    configure(spark)
    reader = (spark.read.option("header", "true").option("encoding", encoding)
              .option("mode", "PERMISSIVE"))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    df = df.withColumn("source_file", F.col("_metadata.file_name"))
    if columns is not None:
        df = df.select(*[F.col(f"`{c}`") for c in channel_names(columns)], "source_file")
    return df


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> None:
    """Store a result table as Parquet, or as CSV with a header row.

    Each task writes its own files, so the write is as parallel as the
    table; `partition_by` splits the output into one folder per key value.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.option("header", "true").csv(path)
    else:
        raise ValueError(f"unsupported table format: {fmt}")

"""Writers for reports and exported datasets, and their declared-schema readers.

Formats are ``csv`` (with a header) and ``parquet``; names are
case-sensitive and anything else raises ``ValueError`` before any write.
Every write replaces the target folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.sources.files import csv_reader

FORMATS = ("csv", "parquet")

# A CSV file whose fields may span lines is read by one task, so large datasets need many files.
ROWS_PER_CSV_FILE = 500_000


def check_format(fmt: str) -> str:
    """Return ``fmt`` if it is a supported output format, else raise ``ValueError``."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported output format {fmt!r}; use one of {', '.join(FORMATS)}")
    return fmt


def write_dataset(
    df: DataFrame,
    path: str,
    fmt: str = "csv",
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
    rows_per_csv_file: int = ROWS_PER_CSV_FILE,
) -> None:
    """Write ``df`` to ``path`` in parallel, replacing what was there.

    CSV keeps surrounding blanks of text values (Spark's writer trims them
    by default), and no file has more than ``rows_per_csv_file`` rows (0: no
    limit). Partitioned overwrites are static: the whole folder is replaced,
    not just the partitions present in ``df``.
    """
    check_format(fmt)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "static")
    if fmt == "csv":
        (
            writer.option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("maxRecordsPerFile", rows_per_csv_file)
            .csv(path)
        )
    else:
        writer.parquet(path)


def read_dataset(spark: SparkSession, path: str, fmt: str, schema: StructType) -> DataFrame:
    """Read a dataset written by :func:`write_dataset` with its declared schema.

    CSV text round trips exactly: NULL and the empty string stay apart, and
    quoted fields may span lines.
    """
    check_format(fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    return csv_reader(spark, schema).csv(path)


def publish_report(df: DataFrame, path: str, fmt: str, keys: list[str]) -> None:
    """Write a bounded report as one data file, rows ascending by ``keys``, NULLs first.

    The report must be small (one row per customer or product): all rows
    meet in one task, which sorts them locally.
    """
    check_format(fmt)
    ordered = df.repartition(1).sortWithinPartitions(*[F.col(k).asc_nulls_first() for k in keys])
    write_dataset(ordered, path, fmt, rows_per_csv_file=0)


def export_partitioned(df: DataFrame, path: str, fmt: str, column: str) -> None:
    """Write a large dataset with one folder per value of ``column``.

    Rows are rebalanced by ``column`` first, so each value lands in few
    files, while adaptive execution still splits a value that holds a large
    share of the rows. NULL values go to Spark's default-partition folder.
    """
    check_format(fmt)
    write_dataset(df.hint("rebalance", column), path, fmt, partition_by=[column])


def write_quarantine(df: DataFrame, path: str) -> DataFrame:
    """Replace the quarantine table at ``path`` with ``df`` (Parquet) and return it as stored."""
    write_dataset(df, path, "parquet")
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""The landing zone that streaming jobs read: delivered lines and the delivery manifest.

Layout under a landing folder::

    lines/landed_date=D/...       file_id, line_no, value, file_name, landed_at
    deliveries/landed_date=D/...  file_id, file_name, landed_at

A delivery's lines land before its manifest row, so a job that sees the
manifest row can count on all of the delivery's lines being present.
Partitioning by landing date lets per-delivery lookups read only the
folders of the dates they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

LINE_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("line_no", IntegerType()),
        StructField("value", StringType()),
        StructField("file_name", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("landed_date", DateType()),
    ]
)

DELIVERY_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("landed_date", DateType()),
    ]
)


def lines_path(landing: str) -> str:
    return f"{landing.rstrip('/')}/lines"


def deliveries_path(landing: str) -> str:
    return f"{landing.rstrip('/')}/deliveries"


def land_deliveries(lines: DataFrame, deliveries: DataFrame, landing: str) -> None:
    """Append deliveries to the landing zone: their lines first, then their manifest rows.

    ``deliveries`` has ``file_id, file_name, landed_at``; only lines of
    those deliveries land, each tagged with its delivery's name and time.
    """
    manifest = deliveries.select(
        "file_id", "file_name", "landed_at", F.to_date("landed_at").alias("landed_date")
    )
    tagged = lines.select("file_id", "line_no", "value").join(manifest, "file_id")
    tagged.hint("rebalance", "landed_date").write.mode("append").partitionBy("landed_date").parquet(lines_path(landing))
    manifest.hint("rebalance", "landed_date").write.mode("append").partitionBy("landed_date").parquet(
        deliveries_path(landing)
    )


def read_line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed lines, oldest files first; each file is read once per checkpoint."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(lines_path(landing))


def read_delivery_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of delivery manifest rows, oldest files first."""
    reader = spark.readStream.schema(DELIVERY_SCHEMA).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(deliveries_path(landing))


def read_landed_lines(spark: SparkSession, landing: str) -> DataFrame:
    """The landed lines as a static table (for lookups of whole deliveries)."""
    return spark.read.schema(LINE_SCHEMA).parquet(lines_path(landing))

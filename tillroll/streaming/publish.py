"""Publishing streaming results as tables that readers can trust.

Two shapes:

* Snapshots: a stateful aggregate in complete mode hands every micro-batch
  the whole current result. Batch N writes it to slot ``N mod 3`` of a small
  ring (``snapshots/slot=K``), then records ``N`` in that slot's one-file
  commit record (``slots/slot=K``). Readers take the slot with the highest
  committed batch, which is never the slot being rewritten, so they never
  see a half-written table; storage stays at three snapshots; and a
  micro-batch replayed after a restart rewrites the same slot.
* Appends: rows produced once per micro-batch go to ``rows/batch=N`` and are
  committed the same way; readers union the committed batches.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _commit(df: DataFrame, out: str, batch_id: int) -> None:
    df.agg(F.count(F.lit(1)).alias("rows")).coalesce(1).write.mode("overwrite").parquet(
        f"{out}/commits/batch={batch_id}"
    )


def committed_batches(spark: SparkSession, out: str) -> list[int]:
    """Batch ids with a commit record."""
    try:
        commits = spark.read.parquet(f"{out}/commits")
    except AnalysisException:
        return []
    return sorted(r.batch for r in commits.select("batch").distinct().collect())


SNAPSHOT_SLOTS = 3


def publish_snapshot(df: DataFrame, out: str, batch_id: int) -> None:
    """Write one micro-batch's full result into its ring slot, then commit the slot."""
    slot = batch_id % SNAPSHOT_SLOTS
    path = f"{out}/snapshots/slot={slot}"
    df.write.mode("overwrite").parquet(path)
    written = df.sparkSession.read.parquet(path)
    written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(batch_id).alias("batch"), "rows").coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{out}/slots/slot={slot}")


def latest_snapshot_slot(spark: SparkSession, out: str) -> int | None:
    """The ring slot holding the highest committed batch."""
    try:
        slots = spark.read.parquet(f"{out}/slots")
    except AnalysisException:
        return None
    best = slots.orderBy(F.desc("batch")).select("slot").first()
    return None if best is None else best.slot


def append_batch(df: DataFrame, out: str, batch_id: int) -> None:
    """Write one micro-batch's new rows, then commit them."""
    path = f"{out}/rows/batch={batch_id}"
    df.write.mode("overwrite").parquet(path)
    _commit(df.sparkSession.read.parquet(path), out, batch_id)


def read_snapshot(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """The latest committed snapshot; empty before the first commit."""
    slot = latest_snapshot_slot(spark, out)
    if slot is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out}/snapshots/slot={slot}")


def read_appended(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """All committed appended rows."""
    batches = committed_batches(spark, out)
    if not batches:
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(f"{out}/rows").where(F.col("batch").isin(batches))
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

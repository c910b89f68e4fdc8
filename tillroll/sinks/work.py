"""Working folders for jobs: under the cluster's shared checkpoint folder.

Jobs that cut lineage or keep state write tables under the folder the
session names in ``spark.checkpoint.dir``, which on a cluster is shared
storage every executor and the driver can reach. A job never invents a
machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that keep state")
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/tillroll/{job}-{uuid.uuid4().hex}"


def kept_table(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh work folder and read it back.

    Later steps start from the stored rows: the plan stays short, and a lost
    executor costs a read instead of a recomputation.
    """
    folder = new_work_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)

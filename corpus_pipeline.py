"""A text corpus made ready for training, in five stages.

Every stage takes the documents that the one before it kept, written as
Parquet and read back, so a lost machine never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import contamination, lines, mixing, near_duplicates, quality
from tillroll.llm.frames import send_few_rows, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a base rule or lie far from their language and source."""
    return quality.keep_good_documents(docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave every line that ten or more documents hold in the first of them only."""
    return lines.drop_common_lines(send_few_rows(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word runs."""
    return near_duplicates.keep_one_of_each(send_few_rows(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark, exactly or edited."""
    return contamination.drop_contaminated(send_few_rows(docs), spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin documents until the sources have their target shares."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_common_lines),
    ("near-duplicate join", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

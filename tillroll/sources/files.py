"""Raw delivery files: fixed-width sales text files and the customer CSV.

These are the formats stores and the CRM send. Both readers take a declared
schema and never infer one. They return the same shapes as the landed
tables, so every operator works on either.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# The customer export: three text fields, bound by position; header names
# are ignored.
CUSTOMER_CSV_SCHEMA = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("name", StringType()),
        StructField("birth_date", StringType()),
    ]
)


def csv_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    """A CSV reader with a declared schema, a header line and quoted fields that may span lines.

    An empty field is NULL and a quoted empty field ("") is the empty string.
    Spark takes both for its text for NULL, which is empty unless set. A text
    that is new in every call cannot stand in the data.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", ",")
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
        .option("multiLine", True)
        .option("nullValue", f"null-{uuid.uuid4().hex}")
    )


def read_customer_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read customer CSV files (header line, comma, UTF-8) with every field as text.

    Fields bind by position and header names are ignored. Short rows are
    padded with NULL, extra fields are cut, an empty field is NULL and a
    quoted empty field is the empty string. A missing path raises when the
    plan is analysed.
    """
    return csv_reader(spark, CUSTOMER_CSV_SCHEMA).csv(path)


def read_sales_text(spark: SparkSession, path: str) -> DataFrame:
    """Read fixed-width sales text files as ``file_name, value`` lines.

    Spark's text reader strips the line break (LF or CRLF) and nothing else.
    ``file_name`` is the file's path, so lines keep their origin through
    every operator. Partition columns of a ``key=value`` folder layout are
    kept as well.
    """
    raw = spark.read.text(path)
    return raw.select(F.col("_metadata.file_path").alias("file_name"), *raw.columns)

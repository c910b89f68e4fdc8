"""Landed tables: the sales lines, the delivery manifest and the customer rows.

A landing process stores each delivered sales file as rows of
``sales_text`` (one row per line, text untouched) and lists each delivery
in ``sales_files``; the customer export lands as ``customer_csv`` with every
field still text. These readers only select the declared columns, so the
Parquet scan reads nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALES_LINES_COLUMNS = ("file_id", "line_no", "value")
SALES_FILES_COLUMNS = ("file_id", "file_name", "landed_at")
CUSTOMER_ROWS_COLUMNS = ("customer_id", "name", "birth_date")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``file_id bigint, line_no int, value string``: one row per delivered line."""
    return spark.read.parquet(table_path(folder, "sales_text")).select(*SALES_LINES_COLUMNS)


def read_sales_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_id bigint, file_name string, landed_at timestamp``: one row per delivery."""
    return spark.read.parquet(table_path(folder, "sales_files")).select(*SALES_FILES_COLUMNS)


def read_customer_rows(spark: SparkSession, folder: str) -> DataFrame:
    """``customer_id, name, birth_date``, all text, as exported."""
    return spark.read.parquet(table_path(folder, "customer_csv")).select(*CUSTOMER_ROWS_COLUMNS)

"""Exports with one folder per sale date: the enriched sales detail and the daily product report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType

from tillroll.operators.enrich import ENRICH_SALES_SQL, enrich_sales
from tillroll.operators.records import LOAD_SALES_SQL
from tillroll.operators.summaries import revenue_summary, summary_sql
from tillroll.sinks.files import check_format, export_partitioned, read_dataset

# Columns of the export as read back; the partition column comes last.
DETAIL_EXPORT_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("line_no", IntegerType()),
        StructField("sale_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("product_id", LongType()),
        StructField("amount", DecimalType(18, 2)),
        StructField("name", StringType()),
        StructField("birth_date", DateType()),
        StructField("sale_date", DateType()),
    ]
)


def export_sales_detail(
    spark: SparkSession,
    sales: DataFrame,
    customers: DataFrame,
    output_dir: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Replace ``output_dir`` with the enriched detail, one folder per sale date.

    Returns the export read back with its declared schema; a filter on
    ``sale_date`` prunes to that date's folder.
    """
    check_format(fmt)
    detail = enrich_sales(sales, customers)
    export_partitioned(detail, output_dir, fmt, "sale_date")
    return read_dataset(spark, output_dir, fmt, DETAIL_EXPORT_SCHEMA)


DAILY_BALANCE_SCHEMA = StructType(
    [
        StructField("product_id", LongType()),
        StructField("total_sales", DecimalType(38, 2)),
        StructField("sale_count", LongType()),
        StructField("avg_ticket", DecimalType(18, 2)),
        StructField("sale_date", DateType()),
    ]
)


def export_daily_balance(spark: SparkSession, sales: DataFrame, output_dir: str, fmt: str = "csv") -> DataFrame:
    """Replace ``output_dir`` with the revenue balance per sale date and product, one folder per date.

    Undated sales have a folder of their own. Returns the report read back.
    """
    check_format(fmt)
    export_partitioned(revenue_summary(sales, ["sale_date", "product_id"]), output_dir, fmt, "sale_date")
    return read_dataset(spark, output_dir, fmt, DAILY_BALANCE_SCHEMA)


DAILY_PRODUCT_BALANCE_SQL = f"""
SELECT product_id, total_sales, sale_count, avg_ticket, sale_date FROM ({summary_sql(LOAD_SALES_SQL, "sale_date, product_id")})
"""

SALES_DETAIL_EXPORT_SQL = f"""
SELECT file_id, line_no, sale_id, customer_id, product_id, amount, name, birth_date, sale_date
FROM ({ENRICH_SALES_SQL})
"""

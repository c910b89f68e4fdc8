"""Steps around the jobs: what a load counts, which stage an error names, flagged rows, and texts that survive CSV."""

import pytest
from pyspark.sql import Observation

from duck_helpers import rows_of, sf_folder
from tillroll.plans import jobs
from tillroll.plans.etl import StageError, run_sales_etl
from tillroll.sinks.files import read_dataset, write_dataset
from tillroll.sources.landed import read_customer_rows, read_sales_lines


def test_loads_count_their_rows_in_the_same_scan(spark):
    folder = sf_folder("odd")
    sales, customers = Observation(), Observation()
    loaded = len(jobs.load_sales(spark, folder, sales).collect())
    assert sales.get["lines_loaded"] == loaded
    assert sales.get["lines_rejected"] == jobs.rejected_lines(spark, folder).count()
    assert sales.get["lines_read"] == read_sales_lines(spark, folder).count()
    assert len(jobs.load_customers(spark, folder, customers).collect()) == customers.get["customers_read"]


def test_no_customers_give_a_warning(spark, scratch_dir, caplog):
    read_customer_rows(spark, sf_folder("odd")).limit(0).write.parquet(f"{scratch_dir}/customer_csv.parquet")
    assert jobs.load_customers(spark, scratch_dir).count() == 0
    assert "no customer rows" in caplog.text


def test_flagged_rows_are_delivered(spark, scratch_dir):
    folder = sf_folder("sf0.001")
    counts = {r["check"]: r["flagged_rows"] for r in jobs.sales_quality_checks(spark, folder, output_dir=f"{scratch_dir}/checks").collect()}
    for name, expected in (("amount_outliers", jobs.iqr_outliers), ("monthly_alerts", jobs.monthly_alerts)):
        rows = spark.read.parquet(f"{scratch_dir}/checks/{name}")
        assert rows_of(rows) == rows_of(expected(spark, folder))
        assert rows.count() == counts[name]


def test_an_unreadable_input_is_an_extract_error(spark, scratch_dir):
    lines, customers = read_sales_lines(spark, sf_folder("sf0.001")), read_customer_rows(spark, sf_folder("sf0.001"))
    broken = lines.selectExpr("file_id", "line_no", "if(line_no > 0, raise_error('unreadable'), value) AS value")
    with pytest.raises(StageError) as error:
        run_sales_etl(spark, broken, customers, f"{scratch_dir}/reports")
    assert error.value.stage == "extract"


def test_control_characters_survive_csv(spark, scratch_dir):
    rows = [(1, "\u0001"), (2, ""), (3, None), (4, "null"), (5, "\u0001 x"), (6, '"'), (7, "a\nb"), (None, " ")]
    df = spark.createDataFrame(rows, "id long, text string")
    write_dataset(df, f"{scratch_dir}/texts", "csv")
    assert rows_of(read_dataset(spark, f"{scratch_dir}/texts", "csv", df.schema)) == rows_of(df)

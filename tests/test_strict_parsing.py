"""Text that only looks like a number or a date is not taken for one."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.functions.parsing import strict_date, strict_integer, strict_scaled_decimal


def parsed(spark, texts, parser):
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "i int, text string")
    return [r.value for r in rows.select("i", parser(F.col("text")).alias("value")).orderBy("i").collect()]


def test_line_breaks_are_no_part_of_a_value(spark):
    assert parsed(spark, ["42", " 42 ", "42\n", "42\r", "\n42", "4\n2"], strict_integer) == [42, 42, None, None, None, None]
    dates = ["1980-05-12", "1980-05-12\n", "1980-05-12\r", "1980-5-12"]
    assert parsed(spark, dates, lambda c: strict_date(c, "yyyy-MM-dd")) == [date(1980, 5, 12), None, None, None]


def test_there_is_no_year_zero(spark):
    assert parsed(spark, ["00000101", "00010101"], lambda c: strict_date(c, "yyyyMMdd")) == [None, date(1, 1, 1)]


def test_long_amounts_are_kept(spark):
    texts = ["123", "123456789012345", "1234567890123456", "-999999999999999999", "1000000000000000000"]
    expected = [Decimal("1.23"), Decimal("1234567890123.45"), Decimal("12345678901234.56"), Decimal("-9999999999999999.99"), None]
    assert parsed(spark, texts, lambda c: strict_scaled_decimal(c, 2)) == expected

"""Customer rows: typing, quarantine of untypable rows, and key audit.

Customer tables are small next to sales (ids are bounded by the five-digit
field of the sales record), but nothing here assumes it: every operator is
a projection or a keyed aggregate.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.functions.parsing import strict_date, strict_integer
from tillroll.layout import BIRTH_DATE_FORMAT


def type_customers(raw: DataFrame) -> DataFrame:
    """Type the customer id and birth date; every row is kept, names untouched."""
    return raw.select(
        strict_integer(F.col("customer_id")).alias("customer_id"),
        F.col("name"),
        strict_date(F.col("birth_date"), BIRTH_DATE_FORMAT).alias("birth_date"),
    )


def customer_rejects(raw: DataFrame) -> DataFrame:
    """Rows whose id or non-NULL birth date cannot be typed, with the reason.

    ``bad_id`` wins when both fields are bad. A NULL birth date is not a fault.
    """
    typed_id = strict_integer(F.col("customer_id"))
    typed_birth = strict_date(F.col("birth_date"), BIRTH_DATE_FORMAT)
    bad_birth = F.col("birth_date").isNotNull() & typed_birth.isNull()
    reason = F.when(typed_id.isNull(), F.lit("bad_id")).when(bad_birth, F.lit("bad_birth_date"))
    return (
        raw.select("customer_id", "name", "birth_date", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def customer_key_audit(customers: DataFrame) -> DataFrame:
    """Typed customer ids found on two or more rows, with how many distinct names they carry."""
    return (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("name").alias("name_count"))
        .where(F.col("row_count") >= 2)
    )


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text in composed Unicode form (NFC), for which Spark has no function."""
    return text.map(lambda value: unicodedata.normalize("NFC", value), na_action="ignore")


def single_blanks(text: Column) -> Column:
    """Text without surrounding white space and with single blanks inside; NULL if nothing is left."""
    spaced = F.btrim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " "))
    return F.when(spaced != "", spaced)


def clean_name(name: Column) -> Column:
    """A name with single blanks, in composed form; NULL if nothing is left."""
    return composed(single_blanks(name))


def customer_master(customers: DataFrame) -> DataFrame:
    """One clean row per customer id, from typed customer rows.

    Name and birth date come from one source row: one with a name if there is
    any, then one with a birth date, then the first in order of name and date.
    So neither row order nor repeated rows matter. ``has_conflict`` tells that
    the id's rows disagree on the name or the birth date.
    """
    named = customers.where(F.col("customer_id").isNotNull()).select("customer_id", clean_name(F.col("name")).alias("name"), "birth_date")
    best = F.min(F.struct(F.col("name").isNull(), F.col("birth_date").isNull(), "name", "birth_date"))

    def differ(column: str) -> Column:
        return F.coalesce(F.min(column) != F.max(column), F.lit(False))

    merged = named.groupBy("customer_id").agg(best.alias("best"), (differ("name") | differ("birth_date")).alias("has_conflict"))
    return merged.select("customer_id", "best.name", "best.birth_date", "has_conflict")


TYPED_CUSTOMERS_SQL = """
SELECT
  CASE WHEN regexp_full_match(trim(customer_id, ' '), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(customer_id, ' ') AS BIGINT) END AS customer_id,
  name,
  CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_CAST(try_strptime(birth_date, '%Y-%m-%d') AS DATE) END AS birth_date,
  customer_id AS raw_customer_id,
  birth_date AS raw_birth_date
FROM customer_csv
"""

LOAD_CUSTOMERS_SQL = f"SELECT customer_id, name, birth_date FROM ({TYPED_CUSTOMERS_SQL})"

CUSTOMER_REJECTS_SQL = f"""
SELECT raw_customer_id AS customer_id, name, raw_birth_date AS birth_date,
  CASE WHEN customer_id IS NULL THEN 'bad_id' ELSE 'bad_birth_date' END AS reason
FROM ({TYPED_CUSTOMERS_SQL})
WHERE customer_id IS NULL OR (raw_birth_date IS NOT NULL AND birth_date IS NULL)
"""

CUSTOMER_KEY_AUDIT_SQL = f"""
SELECT customer_id, count(*) AS row_count, count(DISTINCT name) AS name_count
FROM ({TYPED_CUSTOMERS_SQL})
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING count(*) >= 2
"""

# White space is Unicode's White_Space property.
CUSTOMER_MASTER_SQL = rf"""
WITH c AS (
  SELECT customer_id, birth_date,
    nullif(nfc_normalize(trim(regexp_replace(name, '[\x09-\x0D\x20\x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]+', ' ', 'g'), ' ')), '') AS name
  FROM ({TYPED_CUSTOMERS_SQL}) WHERE customer_id IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY name IS NULL, birth_date IS NULL, name, birth_date) AS place,
    count(DISTINCT name) OVER (PARTITION BY customer_id) > 1 OR count(DISTINCT birth_date) OVER (PARTITION BY customer_id) > 1 AS has_conflict
  FROM c)
SELECT customer_id, name, birth_date, has_conflict FROM ranked WHERE place = 1
"""

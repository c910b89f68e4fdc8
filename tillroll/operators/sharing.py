"""Sales for outside analysts, without anything that names a customer.

The customer id becomes a token that only the owner of a secret can compute,
and the birth date becomes a year that enough customers share.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.customers import LOAD_CUSTOMERS_SQL
from tillroll.operators.records import LOAD_SALES_SQL

SMALLEST_GROUP = 5


def customer_token(customer_id: Column, secret: str) -> Column:
    """The id encrypted as a single block of AES, in hexadecimal digits.

    Encryption keeps different ids apart, which a hash does not promise. Trying
    all ids does not help without the key. The key stands in the query's plan,
    so plans and event logs of the export need the same care as the secret.
    """
    key = hashlib.sha256(secret.encode()).digest()
    block = F.unhex(F.lpad(F.hex(customer_id), 16, "0"))
    return F.lower(F.hex(F.aes_encrypt(block, F.lit(key), F.lit("ECB"), F.lit("PKCS"))))


def shared_birth_years(sales: DataFrame, customers: DataFrame, smallest_group: int) -> DataFrame:
    """``customer_id`` and ``birth_year`` of buyers with one known year that enough buyers have."""
    year = F.year("birth_date")
    known = customers.groupBy("customer_id").agg(F.min(year).alias("birth_year"), F.max(year).alias("last_year"))
    buyers = known.where("birth_year = last_year").join(sales.select("customer_id").distinct(), "customer_id", "left_semi")
    common = buyers.groupBy("birth_year").agg(F.count(F.lit(1)).alias("buyers")).where(F.col("buyers") >= smallest_group)
    return buyers.join(common, "birth_year", "left_semi").select("customer_id", "birth_year")


def shareable_sales(sales: DataFrame, customers: DataFrame, secret: str, smallest_group: int = SMALLEST_GROUP) -> DataFrame:
    """Every decoded sale with the customer's token and, where ``smallest_group`` or more buyers share it, birth year."""
    years = shared_birth_years(sales, customers, smallest_group)
    token = customer_token(F.col("customer_id"), secret).alias("customer_token")
    return sales.join(years, "customer_id", "left").select(token, "birth_year", "product_id", "amount", "sale_date")


# The customer id stands here in place of its token.
SHAREABLE_SALES_SQL = f"""
WITH sales AS ({LOAD_SALES_SQL}),
years AS (
  SELECT customer_id, min(year(birth_date)) AS birth_year FROM ({LOAD_CUSTOMERS_SQL})
  WHERE customer_id IN (SELECT customer_id FROM sales)
  GROUP BY customer_id HAVING count(DISTINCT year(birth_date)) = 1),
common AS (SELECT birth_year FROM years GROUP BY birth_year HAVING count(*) >= {SMALLEST_GROUP})
SELECT s.customer_id, CAST(y.birth_year AS INTEGER) AS birth_year, product_id, amount, sale_date
FROM sales s LEFT JOIN (SELECT * FROM years WHERE birth_year IN (SELECT birth_year FROM common)) y ON y.customer_id = s.customer_id
"""

"""Record layouts: positional fields of fixed-width text records.

A layout turns a column of text records into typed columns with one
``select`` of built-in expressions. Layouts are plain data, so another file
format is another layout, not new code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.parsing import strict_date, strict_integer, strict_scaled_decimal


@dataclass(frozen=True)
class Field:
    """One positional field: 1-based ``start``, ``width`` characters and a kind.

    ``kind`` is ``"integer"`` (bigint), ``"decimal"`` (an integer with
    ``scale`` implied decimals) or ``"date"`` (parsed with ``date_format``).
    """

    name: str
    start: int
    width: int
    kind: str
    scale: int = 0
    date_format: str = ""

    def raw(self, record: Column) -> Column:
        return F.substring(record, self.start, self.width)

    def parse(self, record: Column) -> Column:
        """Typed value of this field, NULL when its text does not parse."""
        text = self.raw(record)
        if self.kind == "integer":
            return strict_integer(text)
        if self.kind == "decimal":
            return strict_scaled_decimal(text, self.scale)
        if self.kind == "date":
            return strict_date(text, self.date_format)
        raise ValueError(f"unknown field kind {self.kind!r}")


@dataclass(frozen=True)
class RecordLayout:
    """An ordered set of fields; a record is valid when it has ``length`` characters."""

    fields: tuple[Field, ...]

    @property
    def length(self) -> int:
        return max(f.start + f.width - 1 for f in self.fields)

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def parsed(self, record: Column) -> dict[str, Column]:
        """Field name to typed value."""
        return {f.name: f.parse(record) for f in self.fields}

    def columns(self, record: Column) -> list[Column]:
        return [value.alias(name) for name, value in self.parsed(record).items()]


# The sales record of the store files: 31 characters, no delimiter.
# sale id 1-5, customer id 6-10, product id 11-15, amount in cents with two
# implied decimals 16-23, sale date yyyyMMdd 24-31.
SALES_LAYOUT = RecordLayout(
    (
        Field("sale_id", 1, 5, "integer"),
        Field("customer_id", 6, 5, "integer"),
        Field("product_id", 11, 5, "integer"),
        Field("amount", 16, 8, "decimal", scale=2),
        Field("sale_date", 24, 8, "date", date_format="yyyyMMdd"),
    )
)

# The customer CSV's birth date format.
BIRTH_DATE_FORMAT = "yyyy-MM-dd"

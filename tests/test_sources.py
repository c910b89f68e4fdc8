"""Raw-file readers: line endings, ragged CSV rows, quoted empties and line breaks, partition folders."""

import os

from tillroll.operators.customers import type_customers
from tillroll.operators.records import load_sales
from tillroll.sources.files import read_customer_csv, read_sales_text

LINE = "0000100001100010004800020230401"


def test_crlf_lines_keep_their_record_length(spark, scratch_dir):
    path = os.path.join(scratch_dir, "sales.txt")
    with open(path, "wb") as fh:
        fh.write((LINE + "\r\n" + LINE.replace("00001", "00002", 1) + "\r\n\r\n").encode("utf-8"))
    lines = read_sales_text(spark, path)
    assert sorted(len(r["value"]) for r in lines.collect()) == [0, 31, 31]
    decoded = load_sales(lines.selectExpr("0L as file_id", "0 as line_no", "value"))
    assert sorted(r["sale_id"] for r in decoded.collect()) == [1, 2]


def test_partition_folders_become_columns(spark, scratch_dir):
    for file_id in (7, 8):
        folder = os.path.join(scratch_dir, "lines", f"file_id={file_id}")
        os.makedirs(folder)
        with open(os.path.join(folder, "part.txt"), "w", encoding="utf-8") as fh:
            fh.write(LINE + "\n")
    lines = read_sales_text(spark, os.path.join(scratch_dir, "lines"))
    assert sorted(r["file_id"] for r in lines.collect()) == [7, 8]
    assert all(r["file_name"].endswith("part.txt") for r in lines.collect())


def test_customer_csv_ragged_rows_quotes_and_blank_lines(spark, scratch_dir):
    path = os.path.join(scratch_dir, "customers.csv")
    # Made-up customer rows for the test.
    text = (
        "id,full name,born\n"
        "1,Ana,1980-01-02\n"
        "2,\"Souza, Bia\"\n"
        "\n"
        "3,Caio,1990-03-04,extra\n"
        "4,\"\",\n"
        "5,,\n"
        "6,\"two\nlines\",2000-01-01\n"
    )
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    rows = {r["customer_id"]: r for r in type_customers(read_customer_csv(spark, path)).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6]
    assert rows[2]["name"] == "Souza, Bia" and rows[2]["birth_date"] is None
    assert str(rows[3]["birth_date"]) == "1990-03-04"
    assert rows[4]["name"] == "" and rows[5]["name"] is None
    assert rows[6]["name"] == "two\nlines"

"""Input that must not be lost, cut or misread without an error; all rows are made up."""

import datetime as dt
import io
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from monthwise.functions.numbers import strict_year
from monthwise.functions.text import label_key
from monthwise.operators import extract, series
from monthwise.sources import workbook
from monthwise.streaming.batch_log import BatchLog


def test_two_thousand_labels_align(spark):
    rows = [(dt.date(2025, m, 1), f"Shop {n}", Decimal(n)) for n in range(0, 1999, 2) for m in (1, 3)]
    sales = spark.createDataFrame(rows, "sales_date date, kind_of_business string, sales decimal(18,2)")
    aligned = series.series_align(sales, [f"SHOP {n}" for n in range(2000)])
    assert aligned.count() == 4000
    some = {(r.sales_date.month, r.kind_of_business): r.sales for r in aligned.where("kind_of_business in ('SHOP 4', 'SHOP 5')").collect()}
    assert some == {(1, "SHOP 4"): 4, (3, "SHOP 4"): 4, (1, "SHOP 5"): None, (3, "SHOP 5"): None}


def test_lines_that_differ_both_stay(spark):
    lines = spark.createDataFrame([("a.csv", 2, "1"), ("a.csv", 2, "1"), ("a.csv", 2, "9")], "source_file string, line_no int, sales string")
    assert sorted(r.sales for r in extract.distinct_lines(lines).collect()) == ["1", "9"]


def test_years_are_whole_to_the_last_digit(spark):
    texts = ["2025.00000000001", "2025." + "0" * 40 + "1", "2025.000", "2.025e3", "2025."]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strict_year("t").alias("y"))
    assert {r.t: r.y for r in found.collect()} == dict(zip(texts, [None, None, 2025, 2025, 2025]))


def test_labels_compare_as_the_collation_does(spark):
    pairs = [("café", "CAFE"), ("Việt", "viet"), ("ΚΑΛΉ", "καλη"), ("й", "и"), ("Ё", "е"), ("й", "Й"), ("Straße", "STRASSE")]
    found = spark.createDataFrame(pairs, "a string, b string").select(
        (label_key("a") == label_key("b")).alias("ours"), F.expr("collate(a, 'UNICODE_CI_AI') = collate(b, 'UNICODE_CI_AI')").alias("theirs")
    )
    assert all(r.ours == r.theirs for r in found.collect())


def test_worksheet_without_content_is_an_error():
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{workbook._MAIN[1:-1]}"><sheets><sheet name="2025"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{workbook._PKG[1:-1]}"/>')
    with zipfile.ZipFile(data) as z, pytest.raises(ValueError, match="2025"):
        workbook._sheet_paths(z)


def test_only_a_missing_log_counts_as_empty(spark, tmp_path):
    assert BatchLog(spark, str(tmp_path / "new")).committed() == []
    with pytest.raises(Exception):
        BatchLog(spark, "nosuchstore://bucket/log").committed()

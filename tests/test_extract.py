"""Extract lines: typing, per-file checks, the CSV scan and the release merge."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from monthwise.operators import extract as X
from monthwise.operators.checks import missing_columns

SCHEMA = (
    "source_file string, file_time timestamp, line_no bigint, year string, month string, naics_code string, "
    "kind_of_business string, sales string"
)
T1 = dt.datetime(2026, 9, 15, 8, 0, 0)
T2 = dt.datetime(2026, 10, 15, 8, 0, 0)


def _lines(spark, name, t, rows):
    return spark.createDataFrame([(name, t, i + 2, *r) for i, r in enumerate(rows)], SCHEMA)


GOOD = [
    ("2025", " jAN ", "4413", "Shoe stores", "12.345"),
    ("2025", "Feb", "NULL", " All retail, total\t", "(S)"),
    ("2025", "Mar", "4413", "Shoe stores", "1e3"),
]


def test_clean_file_is_typed(spark):
    lines = _lines(spark, "a.csv", T1, GOOD)
    rows = {r["month"]: r for r in X.prepare_load(lines).collect()}
    assert rows[1]["sales"] == Decimal("12.35") and rows[1]["month_name"] == "Jan"
    assert rows[2]["naics_code"] is None and rows[2]["kind_of_business"] == "All retail, total"
    assert rows[2]["sales"] is None and rows[3]["sales"] == Decimal("1000.00")
    assert str(rows[3]["sales_date"]) == "2025-03-01"


def test_rejection_reasons_in_order(spark):
    cases = {
        "year.csv": [("abc", "Jan", "1", "A", "1"), ("2025", "January", "1", "B", "1")],
        "month.csv": [("2025", "January", "1", "A", "1"), ("2025", "Jan", "1", " ", "1")],
        "label.csv": [("2025", "Jan", "1", "NA", "1"), ("2025", "Jan", "1", "B", "1e17")],
        "range.csv": [("2025", "Jan", "1", "A", "1e17")],
        "dup.csv": [("2025", "Jan", "NULL", "A", "1"), ("2025", "Jan", None, "A", "2")],
        "fine.csv": GOOD,
    }
    lines = None
    for name, rows in cases.items():
        part = _lines(spark, name, T1, rows)
        lines = part if lines is None else lines.unionByName(part)
    # The fine file delivered twice: exact repeats count once.
    lines = lines.unionByName(_lines(spark, "fine.csv", T1, GOOD))
    audit = {r["source_file"]: r for r in X.batch_audit(X.typed_lines(lines)).collect()}
    assert {k: v["reason"] for k, v in audit.items()} == {
        "year.csv": "bad year", "month.csv": "bad month", "label.csv": "blank label",
        "range.csv": "sales out of range", "dup.csv": "duplicate key", "fine.csv": None,
    }
    assert audit["fine.csv"]["rows"] == 3 and audit["fine.csv"]["null_sales"] == 1
    assert {r["source_file"] for r in X.prepare_load(lines).collect()} == {"fine.csv"}


def test_month_domain_and_blank_labels(spark):
    lines = _lines(spark, "m.csv", T1, [
        ("2025", "January", "1", "A", "1"), ("2025", None, "1", "B", "1"), ("2025", " jan ", "1", " ", "1"),
        ("2025", "SEPT", "1", "C", "1"), ("2025", "sept", "1", None, "1"),
    ])
    assert {r[0] for r in X.bad_months(lines).collect()} == {"January", None, "Sept"}
    assert sorted(r["line_no"] for r in X.blank_label_lines(lines).collect()) == [4, 6]
    assert missing_columns(lines.drop("sales")) == ["sales"]
    assert missing_columns(lines.withColumn("extra", lines["year"])) == []


def test_history_keeps_changes_and_returns_but_not_repeats(spark):
    def delivery(name, day, *rows):
        return _lines(spark, name, dt.datetime(2026, 1, day), [("2025", "Jan", "NULL", *r) for r in rows])

    lines = delivery("a.csv", 1, ("Cafes", "5")).union(delivery("b.csv", 2, ("CAF\u00c9S", "5.00")))
    lines = lines.union(delivery("c.csv", 3, ("Cafes", "NULL"))).union(delivery("d.csv", 4, ("cafes", "5")))
    lines = lines.union(delivery("e.csv", 5, ("Cafes", "1"), ("Cafes", "2")))  # repeats its key: rejected
    lines = lines.union(delivery("d.csv", 4, ("cafes", "5")))  # delivered twice
    typed = X.typed_lines(lines)
    got = X.revision_history(X.accepted_lines(typed, X.batch_audit(typed))).orderBy("valid_from").collect()
    assert [(r["source_file"], r["sales"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in got] == [
        ("a.csv", Decimal("5.00"), 1, 3), ("c.csv", None, 3, 4), ("d.csv", Decimal("5.00"), 4, None)]

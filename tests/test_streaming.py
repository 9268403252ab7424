"""Streaming ingest: results equal the batch jobs, whatever the batching, across restarts."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from monthwise.operators import extract as X
from monthwise.plans.workbook_jobs import FileIngest
from monthwise.streaming import extract_latest, keyed_latest, workbook_ingest
from monthwise.streaming.batch_log import BatchLog
from tests.test_sheets import LAYOUT
from tests.test_workbook import make_xlsx


def _landing_versions(spark, extract, folder, versions):
    vid = F.concat_ws("|", "source_file", F.col("file_time").cast("string"))
    for v in versions:
        extract.filter(vid == v).coalesce(1).write.mode("append").parquet(folder)


def _brute_force_latest(extract):
    rows = X.prepare_load(extract.dropDuplicates(X.LINE))
    typed = X.typed_lines(extract)
    ok = X.accepted_lines(typed, X.batch_audit(typed))
    latest = X.latest_per_key(ok.select(*X.LINE, *X.LOAD_COLUMNS), ["sales_date", "naics_code", "kind_of_business"])
    assert rows.count() == ok.count()
    return sorted(map(repr, latest.select(*X.LOAD_COLUMNS, "source_file").collect()))


def test_extract_stream_restart_and_batching(spark, sf001):
    extract = spark.read.parquet(f"{sf001}/sales_extract.parquet")
    vid = F.concat_ws("|", "source_file", F.col("file_time").cast("string"))
    versions = sorted(r[0] for r in extract.select(vid).distinct().collect())
    expected = _brute_force_latest(extract)

    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    _landing_versions(spark, extract, landing, versions[:2])
    extract_latest.run(spark, landing, f"{root}/state", files_per_batch=1)
    _landing_versions(spark, extract, landing, versions[2:])
    extract_latest.run(spark, landing, f"{root}/state", files_per_batch=1)
    extract_latest.run(spark, landing, f"{root}/state", files_per_batch=1)
    assert sorted(map(repr, extract_latest.latest(spark, f"{root}/state").collect())) == expected

    together = tempfile.mkdtemp(prefix="stream-")
    _landing_versions(spark, extract, f"{together}/landing", list(reversed(versions)))
    extract_latest.run(spark, f"{together}/landing", f"{together}/state")
    assert sorted(map(repr, extract_latest.latest(spark, f"{together}/state").collect())) == expected


def test_a_year_without_new_rows_keeps_its_folder(spark):
    """Two made-up deliveries: the second revises one year, adds one, and leaves one alone."""
    root = tempfile.mkdtemp(prefix="stream-")
    first = [("2020", "Jan", "1.0"), ("2021", "Jan", "2.0")]
    second = [("2021", "Jan", "3.0"), ("2022", "Feb", "4.0")]
    log, seen = BatchLog(spark, f"{root}/state"), []
    for n, lines in enumerate((first, second)):
        rows = [(f"{n}.csv", dt.datetime(2024, 1, 1 + n), i + 2, y, m, "44", "Bakeries", v) for i, (y, m, v) in enumerate(lines)]
        spark.createDataFrame(rows, extract_latest.EXTRACT_SCHEMA).write.mode("append").parquet(f"{root}/landing")
        extract_latest.run(spark, f"{root}/landing", f"{root}/state")
        seen.append(extract_latest.current_years(log))
    assert set(seen[0]) == {2020, 2021} and set(seen[1]) == {2020, 2021, 2022}
    assert seen[1][2020] == seen[0][2020] and seen[1][2021] != seen[0][2021]
    found = {(r["year"], float(r["sales"])) for r in extract_latest.latest(spark, f"{root}/state").collect()}
    assert found == {(2020, 1.0), (2021, 3.0), (2022, 4.0)}


def test_keyed_state_holds_the_latest_figures_and_reports_settled_years(spark):
    """Made-up deliveries, each read after a restart; the third arrives late, the last is partly unreadable."""
    root = tempfile.mkdtemp(prefix="stream-")
    day = lambda month, n: dt.datetime(2024, month, n)
    deliveries = [
        [("a", day(1, 1), "2020", "Jan", "44", "1.0"), ("a", day(1, 1), "2020", "Feb", "44", "2.0"),
         ("a", day(1, 1), "2021", "Jan", "44", "5.0"), ("a", day(1, 1), "2020", "Jan", "NULL", "NULL")],
        [("b", day(2, 15), "2021", "Jan", "44", "6.0")],
        [("c", day(1, 10), "2020", "Feb", "44", "9.0"), ("c", day(1, 10), "2021", "Jan", "44", "7.0")],
        [("d", day(4, 1), "2022", "Mar", "44", "3.0"), ("e", day(4, 1), "abc", "Jan", "44", "8.0")],
    ]
    store = spark.conf.get(keyed_latest.STATE_STORE, None)
    reports = []
    for lines in deliveries:
        rows = [(f, t, i + 2, y, m, code, "Bakeries", v) for i, (f, t, y, m, code, v) in enumerate(lines)]
        spark.createDataFrame(rows, extract_latest.EXTRACT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        keyed_latest.run(spark, f"{root}/landing", f"{root}/state")
        found = keyed_latest.settled_years(spark, f"{root}/state").collect()
        reports.append({(r["naics_code"], r["year"]): (r["months"], r["sales"] and float(r["sales"]), r["settled_at"]) for r in found})
    late = day(2, 15) + dt.timedelta(28)
    first = {("44", 2020): (2, 3.0, day(1, 29)), (None, 2020): (0, None, day(1, 29))}
    assert reports == [{}, first, first, {**first, ("44", 2020): (2, 10.0, late), ("44", 2021): (1, 6.0, late)}]

    latest = keyed_latest.latest(spark, f"{root}/state")
    figures = {(r["naics_code"], str(r["sales_date"]), r["source_file"], r["sales"] and float(r["sales"])) for r in latest.collect()}
    assert figures == {
        ("44", "2020-01-01", "a", 1.0), ("44", "2020-02-01", "c", 9.0), ("44", "2021-01-01", "b", 6.0),
        ("44", "2022-03-01", "d", 3.0), (None, "2020-01-01", "a", None),
    }
    assert [r["source_file"] for r in keyed_latest.quarantine(spark, f"{root}/state").collect()] == ["e"]
    assert spark.conf.get(keyed_latest.STATE_STORE, None) == store
    extract_latest.run(spark, f"{root}/landing", f"{root}/tables")
    assert sorted(map(repr, latest.collect())) == sorted(map(repr, extract_latest.latest(spark, f"{root}/tables").collect()))


def test_keyed_state_without_deliveries_is_empty(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    spark.createDataFrame([], extract_latest.EXTRACT_SCHEMA).write.parquet(f"{root}/landing")
    keyed_latest.run(spark, f"{root}/landing", f"{root}/state")
    assert keyed_latest.latest(spark, f"{root}/state").count() == 0
    assert keyed_latest.settled_years(spark, f"{root}/state").count() == 0


def test_workbook_stream_appends_each_workbook_once(spark):
    root = tempfile.mkdtemp(prefix="wb-stream-")
    landing = os.path.join(root, "landing")
    os.makedirs(os.path.join(landing, "in"))
    good = make_xlsx([("2026", LAYOUT)])
    broken = make_xlsx([("2026", {r: v for r, v in LAYOUT.items() if r != 10})])
    with open(os.path.join(landing, "in", "a.xlsx"), "wb") as fh:
        fh.write(good)
    workbook_ingest.run(spark, landing, f"{root}/state", files_per_batch=1)
    for name, content in (("b.xlsx", broken), ("c.xlsx", good)):
        with open(os.path.join(landing, "in", name), "wb") as fh:
            fh.write(content)
    workbook_ingest.run(spark, landing, f"{root}/state", files_per_batch=1)
    workbook_ingest.run(spark, landing, f"{root}/state", files_per_batch=1)
    rows = workbook_ingest.rows(spark, f"{root}/state").collect()
    assert len(rows) == 72
    assert {r["workbook"] for r in rows} == {"in/a.xlsx", "in/c.xlsx"}
    assert [(r["workbook"], r["reason"]) for r in workbook_ingest.quarantine(spark, f"{root}/state").collect()] == [
        ("in/b.xlsx", "no stop marker")
    ]
    batch = FileIngest(spark.createDataFrame([("in/a.xlsx", good)], "path string, content binary")).rows
    assert sorted(map(repr, [r for r in rows if r["workbook"] == "in/a.xlsx"])) == sorted(map(repr, batch.collect()))


def test_years_of_a_series_share_one_state_entry(spark):
    """Made-up figures of three years, two of which settle at the same time."""
    root = tempfile.mkdtemp(prefix="stream-")
    for day, years in ((1, (2020, 2021, 2022)), (9, (2022,)), (60, (2023,)), (61, (2023,))):
        time = dt.datetime(2024, 1, 1) + dt.timedelta(day)
        rows = [(f"{day}.csv", time, y, str(y), "Jan", "44", "Bakeries", f"{day}.25") for y in years]
        spark.createDataFrame(rows, extract_latest.EXTRACT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        keyed_latest.run(spark, f"{root}/landing", f"{root}/state")
    assert spark.read.format("statestore").option("stateVarName", "latest").load(f"{root}/state/_state").count() == 1
    settled = {(r["year"], str(r["sales"]), r["settled_at"].day) for r in keyed_latest.settled_years(spark, f"{root}/state").collect()}
    assert settled == {(2020, "1.25", 30), (2021, "1.25", 30), (2022, "9.25", 7)}


def test_figures_of_a_series_reach_its_state_in_one_row(spark):
    """Made-up figures of two years, one of them suppressed."""
    root = tempfile.mkdtemp(prefix="stream-")
    months = [("2020", "Jan", "1.25"), ("2020", "Feb", "(S)"), ("2021", "Jan", "3.0")]
    rows = [("a.csv", dt.datetime(2024, 1, 1), n, y, m, "44", "Bakeries", v) for n, (y, m, v) in enumerate(months, 2)]
    spark.createDataFrame(rows, extract_latest.EXTRACT_SCHEMA).write.parquet(f"{root}/landing")
    keyed_latest.run(spark, f"{root}/landing", f"{root}/state")
    assert spark.read.parquet(f"{root}/state/accepted/*/*").count() == 1
    found = {(str(r["sales_date"]), r["sales"] and str(r["sales"])) for r in keyed_latest.latest(spark, f"{root}/state").collect()}
    assert found == {("2020-01-01", "1.25"), ("2020-02-01", None), ("2021-01-01", "3.00")}


def test_a_batch_is_audited_once_and_joined_without_moving_its_lines(spark):
    log = BatchLog(spark, tempfile.mkdtemp(prefix="stream-"))
    time = dt.datetime(2024, 1, 1)
    audit = spark.createDataFrame([("a", time, 1, 0, True, None), ("b", time, 1, 0, False, "bad year")], extract_latest.QUARANTINE_SCHEMA)
    written = log.write_audit(audit, 0, "first")
    log.commit(0, "first")
    assert written.count() == 2
    assert "ResolvedHint (strategy=broadcast)" in written._jdf.queryExecution().analyzed().toString()
    assert [r["source_file"] for r in log.read_all("quarantine", extract_latest.QUARANTINE_SCHEMA).collect()] == ["b"]

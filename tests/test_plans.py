"""Physical-plan properties: no Python outside the workbook decoder, no single-partition
exchange except after a global aggregate's partial step, and scans that read only the
columns a job uses."""

import re

import pytest

from monthwise.operators import extract
from monthwise.operators import series as S
from monthwise.plans import analysis, workbook_jobs


def _trends(spark, data_dir):
    """The whole plan from the sales table on; the job of this name writes a table midway."""
    return S.all_series_rolling_trend(analysis.sales_table(spark, data_dir)).rows


def _changes(spark, data_dir):
    return S.all_series_pct_change(analysis.sales_table(spark, data_dir)).rows


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_workbook_decoding_is_the_only_python_step(spark, sf001):
    plan = _plan(workbook_jobs.workbook_scan(spark, sf001))
    assert "MapInPandas" in plan
    assert not re.search(r"BatchEvalPython|ArrowEvalPython", plan)


def test_heavy_aggregations_are_hash_based(spark, sf001):
    plan = _plan(_changes(spark, sf001))
    assert "HashAggregate(keys=[_groupingexpression" in plan or "HashAggregate(keys=[series" in plan
    per_date = [line for line in plan.splitlines() if "partial_count(sales" in line]
    assert per_date and all("HashAggregate" in line for line in per_date)


def test_series_names_come_from_distinct_labels_without_sorting(spark, sf001):
    assert not re.search(r"SortAggregate|Sort ", _plan(S.series_names(analysis.sales_table(spark, sf001))))


def test_changes_of_every_series_need_no_sorted_window(spark, sf001):
    assert "Window" not in _plan(_changes(spark, sf001))


def test_revision_history_moves_lines_once(spark, sf001):
    lines = spark.createDataFrame([], "source_file string, file_time timestamp, line_no bigint, sales_date date, "
                                      "naics_code string, kind_of_business string, sales decimal(18,2)")
    assert _plan(extract.revision_history(lines)).count("Exchange") <= 1

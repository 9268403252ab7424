"""Analysis jobs over the published monthly sales table.

Each job takes a Spark session and the folder holding the Parquet tables
``monthly_retail_sales`` and ``analysis_groups``, and returns a lazy DataFrame. Label
selections come from ``analysis_groups`` (group name, label, position), so a team edits
that table, not code, to change what is analysed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.operators import series as S
from monthwise.operators import summaries
from monthwise.operators.checks import (
    constraint_violations,
    duplicate_keys,
    missing_series,
    require_empty,
    require_no_surplus,
    total_surplus,
)
from monthwise.sources.tables import literal_rows, read_table, run_folder, write_once

SALES_TABLE = "monthly_retail_sales"
GROUPS_TABLE = "analysis_groups"

HEADLINE = "headline"
GROWTH_TRIO = "growth_trio"
APPAREL_PAIR = "apparel_pair"
FUEL_FOOD_PAIR = "fuel_food_pair"


def sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SALES_TABLE)


def group_labels(spark: SparkSession, data_dir: str, group: str) -> list[str]:
    """The labels of one analysis group in position order (a bounded parameter list)."""
    rows = (
        read_table(spark, data_dir, GROUPS_TABLE)
        .filter(F.col("group_name") == group)
        .select("position", "kind_of_business")
        .distinct()
        .orderBy("position", "kind_of_business")
        .collect()
    )
    if not rows:
        raise ValueError(f"analysis group {group!r} is empty or missing")
    return [r["kind_of_business"] for r in rows]


def exact_labels(spark: SparkSession, data_dir: str, group: str, many: int) -> list[str]:
    """The labels of a group for an analysis of exactly ``many`` series; another number fails."""
    labels = group_labels(spark, data_dir, group)
    if len(labels) != many:
        raise ValueError(f"analysis group {group!r} holds {len(labels)} labels, not {many}")
    return labels


def series_select(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.series_select(sales_table(spark, data_dir), exact_labels(spark, data_dir, HEADLINE, 1)[0])


def series_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.series_preview(sales_table(spark, data_dir), exact_labels(spark, data_dir, HEADLINE, 1)[0])


def rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.rolling_trend(sales_table(spark, data_dir), exact_labels(spark, data_dir, HEADLINE, 1)[0])


def multi_series_select(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.multi_series_select(sales_table(spark, data_dir), group_labels(spark, data_dir, GROWTH_TRIO))


def series_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.series_order(sales_table(spark, data_dir), group_labels(spark, data_dir, GROWTH_TRIO))


def series_align(spark: SparkSession, data_dir: str) -> DataFrame:
    aligned = S.series_align(sales_table(spark, data_dir), group_labels(spark, data_dir, APPAREL_PAIR))
    return aligned.select(S.LABEL, S.DATE, S.SALES)


def rolling_multi_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.rolling_multi_window(sales_table(spark, data_dir), group_labels(spark, data_dir, FUEL_FOOD_PAIR))


def rolling_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.rolling_comparison(sales_table(spark, data_dir), group_labels(spark, data_dir, FUEL_FOOD_PAIR))


def pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.pct_change(sales_table(spark, data_dir), group_labels(spark, data_dir, APPAREL_PAIR))


def contribution_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.contribution_share(sales_table(spark, data_dir), group_labels(spark, data_dir, APPAREL_PAIR))


def average_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.average_contribution(sales_table(spark, data_dir), group_labels(spark, data_dir, APPAREL_PAIR))


def series_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    a, b = exact_labels(spark, data_dir, APPAREL_PAIR, 2)
    return S.series_correlation(sales_table(spark, data_dir), a, b)


def annual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.annual_totals(sales_table(spark, data_dir), group_labels(spark, data_dir, GROWTH_TRIO))


def annual_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.annual_pivot(sales_table(spark, data_dir), group_labels(spark, data_dir, GROWTH_TRIO))


def monthly_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One column per selected series; fails, with their number, when rows share a series' date."""
    sales, labels = sales_table(spark, data_dir), group_labels(spark, data_dir, GROWTH_TRIO)
    per_date = write_once(S.selected_dates(sales, labels), run_folder(spark, "monthly_pivot"), "by_date")
    require_no_surplus(per_date.select((F.col("_n") - 1).alias("surplus")))
    return S.pivot_dates(per_date, labels)


def total_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.total_growth(sales_table(spark, data_dir), group_labels(spark, data_dir, GROWTH_TRIO))


def growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.growth_ranking(sales_table(spark, data_dir), group_labels(spark, data_dir, GROWTH_TRIO))


def with_exclusions(spark: SparkSession, job: str, analyse: Callable[[str], S.SeriesResult]) -> DataFrame:
    """The rows of an analysis; the series it leaves out are listed in the run folder's ``excluded``."""
    folder = run_folder(spark, job)
    result = analyse(folder)
    write_once(result.excluded, folder, "excluded")
    return result.rows


def all_series_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend of every series; those left out are listed in the run folder's ``excluded``."""
    return with_exclusions(spark, "all_series_rolling_trend", lambda folder: S.all_series_rolling_trend(sales_table(spark, data_dir), folder=folder))


def all_series_pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """The changes of every series; those left out are listed in the run folder's ``excluded``."""
    return with_exclusions(spark, "all_series_pct_change", lambda folder: S.all_series_pct_change(sales_table(spark, data_dir), folder=folder))


def series_yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes against the year before; series left out are listed in the run folder's ``excluded``."""
    return with_exclusions(spark, "series_yoy_change", lambda folder: S.all_series_yoy_change(sales_table(spark, data_dir), folder=folder))


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales without their yearly pattern; series left out are listed in the run folder's ``excluded``."""
    return with_exclusions(spark, "seasonal_adjustment", lambda folder: S.seasonal_adjustment(sales_table(spark, data_dir), folder=folder))


def annual_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' yearly share of the headline series."""
    return S.annual_share(sales_table(spark, data_dir), exact_labels(spark, data_dir, HEADLINE, 1)[0])


def all_series_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series left out of the every-series analyses (rolling trend, percent change), with
    each date on which they hold more than one non-NULL row."""
    return S.all_series_rolling_trend(sales_table(spark, data_dir)).excluded


def all_series_annual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.all_series_annual_totals(sales_table(spark, data_dir))


def all_series_growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.all_series_growth_ranking(sales_table(spark, data_dir))


def series_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.code_conflicts(sales_table(spark, data_dir))


def required_series_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_series(read_table(spark, data_dir, GROUPS_TABLE), sales_table(spark, data_dir))


def require_series(spark: SparkSession, data_dir: str, groups: list[str] | None = None) -> None:
    """Fail an analysis when a requested label (of ``groups``, or of every group) has no
    observed sales."""
    missing = required_series_check(spark, data_dir)
    if groups is not None:
        missing = missing.filter(F.col("group_name").isin(groups))
    require_empty(missing, "requested labels have no observed sales")


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.load_summary(sales_table(spark, data_dir))


def latest_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.latest_year_coverage(sales_table(spark, data_dir))


def approx_business_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.approx_business_count(sales_table(spark, data_dir))



def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated (date, label) keys of the published table, exact comparison, before pivots.

    The run folder's ``total`` holds the number of surplus rows over all keys."""
    folder = run_folder(spark, "duplicate_key_check")
    findings = duplicate_keys(sales_table(spark, data_dir), ["sales_date", "kind_of_business"])
    findings = write_once(findings, folder, "findings")
    write_once(literal_rows(spark, "total_surplus bigint", [(total_surplus(findings),)]), folder, "total")
    return findings


def require_unique_series_dates(spark: SparkSession, data_dir: str) -> None:
    """Fail, with the number of surplus rows, when rows of the published table share a (date, label) key."""
    require_no_surplus(duplicate_key_check(spark, data_dir))


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the published table breaking each column rule and the unique key."""
    return constraint_violations(sales_table(spark, data_dir))

"""Analysis reports: the data behind each chart and printed figure of an analysis, as one
long DataFrame with a ``section`` column.

Every report has the columns ``section, kind_of_business, sales_date, year, measure,
value``; a section holds one panel or figure, and ``measure`` names the number in
``value`` (a double). A dashboard filters by section and pivots as it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.operators import series as S
from monthwise.plans.analysis import (
    APPAREL_PAIR,
    FUEL_FOOD_PAIR,
    GROWTH_TRIO,
    HEADLINE,
    exact_labels,
    group_labels,
    require_series,
    sales_table,
)

def _section(df: DataFrame, section: str, measures: list[str], label: Column | None = None,
             date: Column | None = None, year: Column | None = None) -> DataFrame:
    """Unpivot ``measures`` of ``df`` into report rows of one section."""
    cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    return df.select(
        F.lit(section).alias("section"),
        (label if label is not None else F.col(S.LABEL)).alias("kind_of_business"),
        (date if date is not None else F.lit(None).cast("date")).alias("sales_date"),
        (year if year is not None else F.lit(None).cast("int")).alias("year"),
        F.explode(cells).alias("_m"),
    ).select("section", "kind_of_business", "sales_date", "year", "_m.measure", "_m.value")


def trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline trend with its 12-month average, monthly and annual panels of the growth
    group, and the group's growth ranking."""
    require_series(spark, data_dir, [HEADLINE, GROWTH_TRIO])
    sales = sales_table(spark, data_dir)
    headline = exact_labels(spark, data_dir, HEADLINE, 1)[0]
    trio = group_labels(spark, data_dir, GROWTH_TRIO)
    trend = S.rolling_trend(sales, headline)
    monthly = S.series_align(sales, trio)
    annual = S.annual_totals(sales, trio)
    ranking = S.growth_ranking(sales, trio)
    return (
        _section(trend, "headline_trend", ["sales", "rolling_12"], label=F.lit(headline), date=F.col(S.DATE))
        .unionByName(_section(monthly, "monthly_panel", ["sales"], date=F.col(S.DATE)))
        .unionByName(_section(annual, "annual_panel", ["yearly_sales"], year=F.col("year")))
        .unionByName(_section(ranking, "growth_ranking", ["rank_no", "growth_pct"]))
    )


def change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two businesses' monthly panel, percent changes, shares, correlation and average
    shares."""
    require_series(spark, data_dir, [APPAREL_PAIR])
    sales = sales_table(spark, data_dir)
    pair = group_labels(spark, data_dir, APPAREL_PAIR)
    a, b = pair[:2]
    changes = S.pct_change(sales, pair)
    shares = S.contribution_share(sales, pair)
    corr = S.series_correlation(sales, a, b)
    averages = S.average_contribution(sales, pair)
    return (
        _section(changes, "monthly_panel", ["sales"], date=F.col(S.DATE))
        .unionByName(_section(changes, "pct_change", ["pct_change"], date=F.col(S.DATE)))
        .unionByName(_section(shares, "contribution_share", ["share_pct"], date=F.col(S.DATE)))
        .unionByName(
            _section(corr, "correlation", ["correlation"], label=F.concat_ws(" | ", "label_a", "label_b"))
        )
        .unionByName(_section(averages, "average_contribution", ["avg_share_pct"]))
    )


def rolling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 3, 6 and 12-month averages of two businesses, their 12-month comparison and
    annual totals."""
    require_series(spark, data_dir, [FUEL_FOOD_PAIR])
    sales = sales_table(spark, data_dir)
    pair = group_labels(spark, data_dir, FUEL_FOOD_PAIR)
    rolling = S.rolling_multi_window(sales, pair)
    annual = S.annual_totals(sales, pair)
    return (
        _section(rolling, "rolling_means", ["sales", "rolling_3", "rolling_6", "rolling_12"], date=F.col(S.DATE))
        .unionByName(_section(rolling, "rolling_comparison", ["rolling_12"], date=F.col(S.DATE)))
        .unionByName(_section(annual, "annual_panel", ["yearly_sales"], year=F.col("year")))
    )

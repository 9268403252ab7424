"""Monthly time-series operators over the long sales table.

A series is all rows of one ``kind_of_business`` label. Labels are compared ignoring case
and accents. Two axes exist and give different window results:

* the *observed* axis of one series: its non-NULL rows in date order, so rolling frames
  reach across gaps;
* the *aligned* axis of a selection: every date on which at least one selected series has a
  non-NULL value. A series missing on an axis date holds NULL there, which blanks the
  windows that contain it. Dates missing from every selected series are not on the axis.

Windows count positions on an axis, never calendar months. Sums stay decimal; ratios and
means are doubles. Selected labels come in as a list (the requested spellings), which is
also how outputs name the series.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import add, and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.numbers import percent_change, ratio
from monthwise.functions.text import label_column_name, label_key, smallest
from monthwise.operators.checks import CheckFailed, fail_when
from monthwise.operators.ordering import bring_together, global_row_number
from monthwise.sources.tables import literal_rows, run_folder, write_once

DATE, LABEL, SALES = "sales_date", "kind_of_business", "sales"

REPEATED_DATE_MESSAGE = "a selected series has two non-NULL rows on one date"


def _requested(sales: DataFrame, labels: Sequence[str]) -> DataFrame:
    if not labels:
        raise ValueError("at least one label is required")
    listed = F.posexplode(F.array(*[F.lit(x) for x in labels])).alias("index", "requested")
    return sales.sparkSession.range(1).select(listed).select((F.col("index") + 1).alias("position"), "requested")


def _label_at(labels: Sequence[str], position: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in labels]), position)


def selected_rows(sales: DataFrame, labels: Sequence[str], observed_only: bool = True) -> DataFrame:
    """Rows of the selected series with their ``position`` in the selection and the
    ``requested`` spelling. A selection of any length is joined as its measured size allows."""
    req = _requested(sales, labels)
    rows = sales.join(req, label_key(sales[LABEL]) == label_key(req["requested"]))
    if observed_only:
        rows = rows.filter(F.col(SALES).isNotNull())
    return rows


def series_select(sales: DataFrame, label: str) -> DataFrame:
    """One series' non-NULL values in date order."""
    return selected_rows(sales, [label]).select(DATE, SALES).orderBy(DATE)


def series_preview(sales: DataFrame, label: str, n: int = 5) -> DataFrame:
    """The first ``n`` observed months of one series."""
    return series_select(sales, label).limit(n)


def multi_series_select(sales: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Non-NULL rows of several series, named by the requested spelling."""
    return selected_rows(sales, labels).select(DATE, F.col("requested").alias(LABEL), SALES)


def series_order(sales: DataFrame, labels: Sequence[str]) -> DataFrame:
    """The selected observations numbered by date, then label ignoring case and accents."""
    rows = multi_series_select(sales, labels)
    numbered = global_row_number(rows, [F.col(DATE), label_key(F.col(LABEL)), F.col(LABEL)])
    return numbered.select("row_no", DATE, LABEL, SALES)


def _observed_rolling(rows: DataFrame, partition: Sequence[str], n: int, name: str) -> DataFrame:
    frame = Window.partitionBy(*partition).orderBy(DATE).rowsBetween(-(n - 1), 0)
    mean = F.sum(SALES).over(frame).cast("double") / F.lit(float(n))
    return rows.withColumn(name, F.when(F.count(SALES).over(frame) == n, mean))


def rolling_trend(sales: DataFrame, label: str, n: int = 12) -> DataFrame:
    """Trailing mean of the last ``n`` observed values of one series (NULL for the first
    ``n - 1``). Fails when the series has two non-NULL rows on one date."""
    rows = selected_rows(sales, [label])
    per_date = rows.groupBy("position", DATE).agg(
        F.count(F.lit(1)).alias("_n"), F.max(SALES).alias(SALES)
    )
    per_date = fail_when(per_date, F.col("_n") > 1, REPEATED_DATE_MESSAGE)
    out = _observed_rolling(per_date, ["position"], n, f"rolling_{n}")
    return out.select(DATE, SALES, f"rolling_{n}").orderBy(DATE)


def selected_dates(sales: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Each selected series' observed dates: its ``position``, the number of rows ``_n`` and the value."""
    return selected_rows(sales, labels).groupBy("position", DATE).agg(F.count(F.lit(1)).alias("_n"), F.max(SALES).alias(SALES))


def align_dates(per_date: DataFrame, labels: Sequence[str]) -> DataFrame:
    """:func:`selected_dates` on their shared axis, one row per label and axis date.

    Each series has one value per date, so an axis date holds at most one value per selected
    label; listing every position of the selection beside them fills the gaps without any join.
    """
    per_date = fail_when(per_date, F.col("_n") > 1, REPEATED_DATE_MESSAGE)
    axis = per_date.groupBy(DATE).agg(F.map_from_entries(F.collect_list(F.struct("position", SALES))).alias("_values"))
    every = axis.select(DATE, "_values", F.explode(F.sequence(F.lit(1), F.lit(len(labels)))).alias("position"))
    long = every.select(DATE, "position", F.try_element_at("_values", F.col("position")).alias(SALES))
    return long.withColumn(LABEL, _label_at(labels, F.col("position")))


def series_align(sales: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Selected series on their shared axis."""
    return align_dates(selected_dates(sales, labels), labels)


def _axis_window(n: int | None = None) -> Window:
    w = Window.partitionBy("position").orderBy(DATE)
    return w.rowsBetween(-(n - 1), 0) if n else w


def _aligned_mean(n: int) -> Column:
    frame = _axis_window(n)
    mean = F.sum(SALES).over(frame).cast("double") / F.lit(float(n))
    return F.when(F.count(SALES).over(frame) == n, mean)


def rolling_multi_window(sales: DataFrame, labels: Sequence[str], sizes: Sequence[int] = (3, 6, 12)) -> DataFrame:
    """Trailing means on the aligned axis; NULL unless all ``n`` positions hold values."""
    aligned = series_align(sales, labels)
    out = aligned.select(LABEL, DATE, SALES, *[_aligned_mean(n).alias(f"rolling_{n}") for n in sizes])
    return out


def pct_change(sales: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Percent change from the previous axis date, with no filling of gaps."""
    aligned = series_align(sales, labels)
    previous = F.lag(SALES).over(_axis_window())
    return aligned.select(LABEL, DATE, SALES, percent_change(F.col(SALES), previous).alias("pct_change"))


def contribution_share(sales: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Each series as a percentage of the selection's total on the date."""
    aligned = series_align(sales, labels)
    total = F.sum(SALES).over(Window.partitionBy(DATE))
    return aligned.select(LABEL, DATE, SALES, (ratio(F.col(SALES), total) * 100.0).alias("share_pct"))


def average_contribution(sales: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Unweighted mean of each series' non-NULL shares, to 2 decimals (half even)."""
    shares = contribution_share(sales, labels)
    means = shares.groupBy(LABEL).agg(F.bround(F.avg("share_pct"), 2).alias("avg_share_pct"))
    # Every requested label gets a row, NULL when it never has a share.
    req = literal_rows(shares.sparkSession, f"{LABEL} string", [(x,) for x in labels])
    return req.join(means, LABEL, "left")


def series_correlation(sales: DataFrame, label_a: str, label_b: str) -> DataFrame:
    """Pearson correlation of two series over dates where both have values, to 3 decimals;
    NULL when fewer than two such dates exist or either side is constant."""
    aligned = series_align(sales, [label_a, label_b])
    pairs = aligned.groupBy(DATE).agg(
        F.max(F.when(F.col("position") == 1, F.col(SALES))).cast("double").alias("a"),
        F.max(F.when(F.col("position") == 2, F.col(SALES))).cast("double").alias("b"),
    )
    sxy, sxx, syy = (F.regr_sxy("b", "a"), F.regr_sxx("b", "a"), F.regr_syy("b", "a"))
    denominator = F.sqrt(sxx * syy)
    corr = F.when(denominator > 0, sxy / denominator)
    stats = pairs.agg(corr.alias("c"))
    return stats.select(
        F.lit(label_a).alias("label_a"), F.lit(label_b).alias("label_b"), F.bround("c", 3).alias("correlation")
    )


def annual_totals(sales: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Exact yearly sum of non-NULL sales per selected label (codes added together)."""
    rows = selected_rows(sales, labels)
    return rows.groupBy("year", "position", F.col("requested").alias(LABEL)).agg(
        F.sum(SALES).alias("yearly_sales")
    ).select("year", LABEL, "yearly_sales")


def _growth(totals: DataFrame, key: Sequence[str], first: int | None, last: int | None) -> DataFrame:
    """Growth between two shared endpoint years per key."""
    def total_in(year: int | None) -> Column:
        return F.max(F.when(F.col("year") == F.lit(year), F.col("yearly_sales")))

    g = totals.groupBy(*key).agg(total_in(first).alias("_first"), total_in(last).alias("_last"))
    return g.withColumn("growth_pct", percent_change(F.col("_last"), F.col("_first"))).drop("_first", "_last")


def _endpoints(totals: DataFrame) -> tuple[int | None, int | None]:
    row = totals.agg(F.min("year"), F.max("year")).first()
    return row[0], row[1]


def total_growth(sales: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Percent growth from the selection's first to its last year, endpoints shared."""
    totals = annual_totals(sales, labels)
    first, last = _endpoints(totals)
    growth = _growth(totals, [LABEL], first, last)
    req = literal_rows(sales.sparkSession, f"{LABEL} string", [(x,) for x in labels])
    return req.join(growth, LABEL, "left").select(LABEL, "growth_pct")


def growth_ranking(sales: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Selected labels by growth, highest first (+Infinity first), NULL last."""
    growth = total_growth(sales, labels)
    ranked = global_row_number(growth, [F.desc_nulls_last("growth_pct"), F.asc(LABEL)], "rank_no")
    return ranked.select(F.col("rank_no").cast("int"), LABEL, "growth_pct")


def _wide(long: DataFrame, index: str, value: str, labels: Sequence[str]) -> DataFrame:
    """One row per ``index`` value, one column per label named by :func:`label_column_name`."""
    cols = [
        F.max(F.when(F.col("position") == i + 1, F.col(value))).alias(label_column_name(x))
        for i, x in enumerate(labels)
    ]
    return long.groupBy(index).agg(*cols).orderBy(index)


def pivot_dates(per_date: DataFrame, labels: Sequence[str]) -> DataFrame:
    """:func:`selected_dates` as one row per date, one column per label."""
    return _wide(align_dates(per_date, labels), DATE, SALES, labels)


def monthly_pivot(sales: DataFrame, labels: Sequence[str]) -> DataFrame:
    return pivot_dates(selected_dates(sales, labels), labels)


def annual_pivot(sales: DataFrame, labels: Sequence[str]) -> DataFrame:
    rows = selected_rows(sales, labels)
    totals = rows.groupBy("year", "position").agg(F.sum(SALES).alias("yearly_sales"))
    return _wide(totals, "year", "yearly_sales", labels)


def rolling_comparison(sales: DataFrame, labels: Sequence[str], n: int = 12) -> DataFrame:
    aligned = series_align(sales, labels).withColumn("_r", _aligned_mean(n))
    return _wide(aligned, DATE, "_r", labels)


# ---------------------------------------------------------------------------------------
# Every series at once. Series are label groups under case- and accent-insensitive
# comparison, named by their smallest spelling in code-point order.


class SeriesResult(NamedTuple):
    rows: DataFrame
    excluded: DataFrame


def series_names(sales: DataFrame) -> DataFrame:
    """Each series' display name, its smallest spelling in code-point order.

    Taken from the distinct spellings, which a keys-only hash aggregation finds; comparison keys
    and the string minimum then take those few rows, not every sales row.
    """
    pairs = sales.select(LABEL).distinct().select(label_key(LABEL).alias("series"), LABEL)
    return pairs.groupBy("series").agg(smallest(LABEL).alias(LABEL))


def per_series_date(sales: DataFrame) -> DataFrame:
    """One row per (series, date): the number of non-NULL rows and the value.

    Nearly every row has a series and date of its own. A label that holds a third of all rows is
    still spread over its dates.
    """
    rows = sales.select(label_key(LABEL).alias("series"), DATE, SALES)
    by_date = bring_together(rows, "series", DATE).groupBy("series", DATE)
    return by_date.agg(F.count(SALES).alias("_n"), F.max(SALES).alias(SALES))


def series_dates(sales: DataFrame, folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """One row per (series, date), and the names of the series.

    With a ``folder`` both are written there first, so that a result and its side report don't each
    aggregate the whole table.
    """
    per_date, names = per_series_date(sales), series_names(sales)
    if folder is None:
        return per_date, names
    return write_once(per_date, folder, "by_date"), write_once(names, folder, "names")


def excluded_series(per_date: DataFrame, names: DataFrame) -> DataFrame:
    repeated = per_date.filter(F.col("_n") > 1)
    return repeated.join(names, "series").select(LABEL, DATE, F.col("_n").alias("rows_on_date"))


def single_valued(per_date: DataFrame) -> DataFrame:
    """The observed dates of the series that never hold two non-NULL rows on one date."""
    worst = F.max("_n").over(Window.partitionBy("series"))
    return per_date.withColumn("_max_n", worst).filter((F.col("_max_n") <= 1) & (F.col("_n") == 1))


def all_series_rolling_trend(sales: DataFrame, n: int = 12, folder: str | None = None) -> SeriesResult:
    """Trailing ``n``-observation mean of every series that has one value per date."""
    per_date, names = series_dates(sales, folder)
    rolled = _observed_rolling(single_valued(per_date), ["series"], n, f"rolling_{n}")
    rows = rolled.join(names, "series").select(LABEL, DATE, SALES, f"rolling_{n}")
    return SeriesResult(rows, excluded_series(per_date, names))


def table_axis(sales: DataFrame) -> list:
    """Dates on which any series has a non-NULL value, ascending. The list is bounded by
    the calendar (first-of-month dates), not by the number of rows."""
    dates = sales.filter(F.col(SALES).isNotNull()).select(DATE).distinct()
    return sorted(r[0] for r in dates.collect())


def all_series_pct_change(sales: DataFrame, folder: str | None = None) -> SeriesResult:
    """Month-over-month percent change of every series on the table's common axis.

    Each series gathers its (date, value) pairs into a map, bounded by the calendar. Every
    axis date then looks up its own value and that of the date before it, without sorting.
    """
    per_date, names = series_dates(sales, folder)
    axis = table_axis(per_date)
    per_series = per_date.groupBy("series").agg(
        F.max("_n").alias("_max_n"),
        F.map_from_entries(F.collect_list(F.when(F.col("_n") == 1, F.struct(DATE, SALES)))).alias("_obs"),
    )
    kept = per_series.filter(F.col("_max_n") <= 1).join(names, "series")
    steps = literal_rows(sales.sparkSession, f"_before date, {DATE} date", list(zip([None, *axis], axis)))
    grid = kept.crossJoin(F.broadcast(steps))
    value, previous = (F.try_element_at("_obs", F.col(date)) for date in (DATE, "_before"))
    rows = grid.select(LABEL, DATE, value.alias(SALES), percent_change(value, previous).alias("pct_change"))
    return SeriesResult(rows, excluded_series(per_date, names))


def all_series_yoy_change(sales: DataFrame, folder: str | None = None) -> SeriesResult:
    """Percent change of every observed month from the same month and day a year earlier.

    Dates are numbered year * 10000 + month * 100 + day, so the date a year earlier is the one
    numbered 10000 less: a window frame of that single number finds it without a join.
    """
    per_date, names = series_dates(sales, folder)
    number = F.year(DATE) * 10000 + F.month(DATE) * 100 + F.day(DATE)
    year_ago = F.max(SALES).over(Window.partitionBy("series").orderBy(number).rangeBetween(-10000, -10000))
    rows = single_valued(per_date).withColumn("sales_year_ago", year_ago).join(names, "series")
    change = percent_change(F.col(SALES), F.col("sales_year_ago")).alias("yoy_pct")
    return SeriesResult(rows.select(LABEL, DATE, SALES, "sales_year_ago", change), excluded_series(per_date, names))


def seasonal_adjustment(sales: DataFrame, folder: str | None = None) -> SeriesResult:
    """Every series' trend, the seasonal factor of each month and the sales without it.

    ``trend`` is the centred mean over a year: 13 calendar months, the outermost two at half weight,
    NULL unless all are observed. A month's index is the mean of sales / trend over the years, where
    the trend is positive; its factor is the index relative to the mean of all twelve. Factors and
    adjusted sales are NULL for a series in which an index is missing or not positive. All steps are
    windows over one partitioning by series, whose size the calendar bounds. Sums over the months
    around each row are differences of running totals, which are exact and take each row once.
    """
    per_date, names = series_dates(sales, folder)
    series = Window.partitionBy("series")
    by_month = series.orderBy(F.year(DATE) * 12 + F.month(DATE))

    def around(total: Callable[[str], Column], months: int) -> Column:
        up_to, before = (total(SALES).over(by_month.rangeBetween(Window.unboundedPreceding, n)) for n in (months, -months - 1))
        return up_to - F.coalesce(before, F.lit(0))

    doubled = (around(F.sum, 6) + around(F.sum, 5)).cast("double")
    rows = single_valued(per_date).withColumn("trend", F.when(around(F.count, 6) == 13, doubled / 24.0))
    rows = rows.withColumn("_ratio", F.when(F.col("trend") > 0, F.col(SALES).cast("double") / F.col("trend")))
    means = [F.avg(F.when(F.month(DATE) == m, F.col("_ratio"))).over(series) for m in range(1, 13)]
    rows = rows.withColumn("_index", F.array(*means))
    indexes = [F.get("_index", F.lit(m)) for m in range(12)]
    positive = reduce(and_, [index > 0 for index in indexes])
    factor = F.when(positive, F.element_at("_index", F.month(DATE)) / (reduce(add, indexes) / 12.0))
    rows = rows.withColumn("seasonal_factor", factor).join(names, "series")
    adjusted = (F.col(SALES).cast("double") / F.col("seasonal_factor")).alias("adjusted_sales")
    return SeriesResult(
        rows.select(LABEL, DATE, SALES, "trend", "seasonal_factor", adjusted), excluded_series(per_date, names)
    )


def annual_share(sales: DataFrame, total: str) -> DataFrame:
    """Every series' yearly sales as a percentage of the series ``total`` in the same year.

    Fails when ``total`` has no sales at all. Its yearly sums, one row per calendar year, are
    taken first and joined as literal rows.
    """
    sums = annual_totals(sales, [total]).select("year", "yearly_sales").collect()
    if not sums:
        raise CheckFailed(f"the total series {total!r} has no observed sales")
    totals = literal_rows(sales.sparkSession, "year int, _total decimal(28,2)", [tuple(row) for row in sums])
    share = (ratio(F.col("yearly_sales"), F.col("_total")) * 100.0).alias("share_pct")
    return all_series_annual_totals(sales).join(totals, "year", "left").select("year", LABEL, "yearly_sales", share)


def all_series_annual_totals(sales: DataFrame) -> DataFrame:
    """Exact yearly totals of every series, spellings and codes added together."""
    per_year = sales.groupBy(label_key(LABEL).alias("series"), "year").agg(
        F.sum(SALES).alias("yearly_sales"), F.count(SALES).alias("_n")
    )
    named = per_year.filter(F.col("_n") > 0).join(series_names(sales), "series")
    return named.select("year", LABEL, "yearly_sales")


def all_series_growth(sales: DataFrame) -> DataFrame:
    """Growth of every series between the table's first and last year with sales."""
    folder = run_folder(sales.sparkSession, "all_series_growth")
    totals = write_once(all_series_annual_totals(sales), folder, "totals")
    first, last = _endpoints(totals)
    return _growth(totals, [LABEL], first, last)


def all_series_growth_ranking(sales: DataFrame) -> DataFrame:
    ranked = global_row_number(
        all_series_growth(sales), [F.desc_nulls_last("growth_pct"), F.asc(LABEL)], "rank_no"
    )
    return ranked.select("rank_no", LABEL, "growth_pct")


def code_conflicts(sales: DataFrame) -> DataFrame:
    """Label groups spread over several codes or spellings, with the most non-NULL rows
    the group has on one date. Each count comes from a keys-only distinct (hash
    aggregation) followed by a per-series count over the few distinct rows."""
    key = label_key(LABEL).alias("series")
    spellings = (
        sales.select(key, F.col(LABEL)).distinct()
        .groupBy("series").agg(F.count(F.lit(1)).alias("spellings"), F.min(LABEL).alias(LABEL))
    )
    codes = sales.select(key, "naics_code").distinct().groupBy("series").agg(F.count(F.lit(1)).alias("codes"))
    crowd = per_series_date(sales).groupBy("series").agg(F.max("_n").alias("max_rows_per_date"))
    shape = spellings.join(codes, "series").filter((F.col("codes") > 1) | (F.col("spellings") > 1))
    return shape.join(crowd, "series").select(LABEL, "codes", "spellings", "max_rows_per_date")

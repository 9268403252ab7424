"""Checks, estimates and likenesses of series, with planted findings; all figures are made up."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthwise.operators import components, distribution, estimates, shifts
from monthwise.operators import extract as X
from monthwise.operators import series as S
from monthwise.sources.tables import read_table, run_folder

SALES = "sales_date date, year int, naics_code string, kind_of_business string, sales decimal(18,2)"
PATTERN = [0.8, 0.9, 1.0, 1.0, 1.1, 1.0, 1.0, 1.0, 0.9, 1.0, 1.1, 1.2]


def _month(n):
    return dt.date(2000 + n // 12, n % 12 + 1, 1)


def _sales(spark, series, code="1"):
    """One row per month of each series, from January 2000; values are repeated in the given order."""
    rows = [
        (_month(n), _month(n).year, code, label, None if v is None else round(v, 2))
        for label, values in series.items()
        for n, v in enumerate(values)
    ]
    schema = SALES.replace("decimal(18,2)", "double")
    return spark.createDataFrame(rows, schema).withColumn("sales", F.col("sales").cast("decimal(18,2)"))


def test_an_outlier_does_not_hide_the_next(spark):
    rows = [("a", _month(n), 0.0, 100.0 + n % 3, 2.0) for n in range(40)]
    rows[20], rows[22], rows[39] = (("a", _month(n), 0.0, v, 2.0) for n, v in ((20, 500.0), (22, 10.0), (39, None)))
    rows += [("flat", _month(n), 0.0, 50.0 if n != 5 else 50.4, 1.0) for n in range(12)]
    rows += [("jump", _month(n), 0.0, 50.0 if n != 5 else 49.0, 1.0) for n in range(12)]
    df = spark.createDataFrame(rows, "kind_of_business string, sales_date date, sales double, adjusted_sales double, seasonal_factor double")
    found = {(r.kind_of_business, r.sales_date): r for r in shifts.unusual_months(df).collect()}
    assert set(found) == {("a", _month(20)), ("a", _month(22)), ("jump", _month(5))}
    assert found["jump", _month(5)].deviations == -math.inf
    # around month 20 lie 100, 101 and 102 and both outliers: median 101, median distance 1
    assert found["a", _month(20)].usual_sales == 202.0
    assert math.isclose(found["a", _month(20)].deviations, 399 / 1.4826)


def test_neighbouring_months_are_gathered_once_per_series(spark):
    df = spark.range(1).selectExpr("'a' kind_of_business", "date'2020-01-01' sales_date", "1.0D sales", "1.0D adjusted_sales", "1.0D seasonal_factor")
    plan = shifts.unusual_months(df)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "Window" not in plan


def test_level_shifts_are_found(spark):
    noise = np.random.default_rng(1).normal(0, 0.01, 120)
    steady = [math.exp(4 + 0.002 * n + noise[n]) for n in range(120)]
    jump = [v * (1.5 if n >= 50 else 1) for n, v in enumerate(steady)]
    rows = [(label, _month(n), v) for label, values in (("steady", steady), ("jump", jump), ("short", steady[:23])) for n, v in enumerate(values)]
    rows += [("zero", _month(n), 0.0) for n in range(40)]
    df = spark.createDataFrame(rows, "kind_of_business string, sales_date date, adjusted_sales double")
    found = {}
    for r in shifts.level_shifts(df).orderBy("kind_of_business", "start_date").collect():
        found.setdefault(r.kind_of_business, []).append(r)
    assert set(found) == {"steady", "jump"} and len(found["steady"]) == 1
    first, second = found["jump"]
    assert (first.start_date, first.end_date, second.start_date, second.months) == (_month(0), _month(49), _month(50), 70)
    assert first.shift_pct is None and abs(second.shift_pct - 50) < 2 and abs(second.growth_pct - 2.4) < 0.5


def test_the_cheapest_cut_equals_trying_all():
    rng = np.random.default_rng(2)
    for _ in range(5):
        x, y = np.arange(40.0), np.cumsum(rng.normal(0, 1, 40))

        def cost(a, b):
            return float(np.sum((y[a:b] - np.polyval(np.polyfit(x[a:b], y[a:b], 1), x[a:b])) ** 2)) + 2.0

        options = [[0, 40], *([0, a, 40] for a in range(12, 29)), *([0, a, b, 40] for a in range(12, 17) for b in range(a + 12, 29))]
        best = min(options, key=lambda cuts: sum(map(cost, cuts, cuts[1:])))
        assert shifts.cheapest_cut(x, y, 2.0) == best


def test_suppressed_months(spark):
    whole = [100 * 1.01**n * PATTERN[n % 12] for n in range(72)]
    gaps = [None if n in (0, 30, 31, 71) else v for n, v in enumerate(whole)]
    series = {"A": gaps, "a": [None] * 72, "short": [5.0, None, 5.0], "zeros": [0.0] * 40 + [None, 0.0], "none": [None], "twice": [1.0], "TWICE": [2.0]}
    rows, excluded = estimates.suppressed_sales(_sales(spark, series))
    found = {(r.kind_of_business, r.sales_date): r for r in rows.collect()}
    assert {k for k, _ in found} == {"A", "short", "zeros"} and ("A", _month(0)) not in found and ("A", _month(71)) not in found
    for n in range(1, 71):
        r = found["A", _month(n)]
        assert r.low <= r.filled_sales <= r.high and abs(r.filled_sales / whole[n] - 1) < (0.03 if n in (30, 31) else 0.001)
        assert n in (30, 31) or float(r.sales) == r.filled_sales == r.low == r.high
    assert tuple(found["short", _month(1)])[2:] == (None,) * 4 and tuple(found["zeros", _month(40)])[2:] == (None, 0.0, 0.0, 0.0)
    assert [(r.kind_of_business, r.rows_on_date) for r in excluded.collect()] == [("TWICE", 2)]
    assert estimates.suppressed_sales(_sales(spark, series).limit(0)).rows.count() == 0


@pytest.mark.parametrize("run", [estimates.suppressed_sales, estimates.sales_forecast])
def test_dates_of_a_series_move_before_they_are_gathered(spark, run):
    sales = _sales(spark, {"a": [1.0] * 40})
    plan = run(sales, run_folder(spark, "gathered")).rows._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.index("partial_collect_list") < plan.index("REPARTITION_BY_NUM")  # plans list their last step first


def _quality(pairs):
    """Median error of estimates and of last year's figures, and the share inside the bounds."""
    true, estimate, low, high, ago = np.array(pairs, float).T
    return np.median(abs(estimate / true - 1)), np.median(abs(ago / true - 1)), np.mean((low <= true) & (true <= high))


def _against_hidden(sales, hidden, run, value):
    """Hide some figures, run an estimate, and pair it with the hidden figures that have one a year before."""
    keys = ["kind_of_business", "sales_date"]
    known = sales.withColumn("sales", F.when(~hidden, F.col("sales")))
    before = known.select("kind_of_business", F.add_months("sales_date", 12).alias("sales_date"), F.col("sales").alias("ago"))
    truth = sales.where(hidden & (F.col("sales") > 0)).select(*keys, F.col("sales").alias("true"))
    rows = truth.join(before.where("ago > 0"), keys).join(run(known).rows.select(*keys, value, "low", "high"), keys)
    return _quality([tuple(r) for r in rows.where(F.col(value).isNotNull()).select("true", value, "low", "high", "ago").collect()])


@pytest.mark.parametrize("run, value", [(estimates.suppressed_sales, "filled_sales"), (estimates.sales_forecast, "forecast")])
def test_estimates_of_hidden_figures_beat_last_years(spark, sf01, run, value):
    sales = read_table(spark, sf01, "monthly_retail_sales")
    last = sales.where("sales is not null").agg(F.max("sales_date")).first()[0]
    hidden = F.pmod(F.xxhash64("sales_id"), F.lit(20)) == 0 if value == "filled_sales" else F.col("sales_date") > F.add_months(F.lit(last), -12)
    error, last_years, inside = _against_hidden(sales, F.col("sales").isNotNull() & hidden, run, value)
    assert error < 0.7 * last_years and 0.8 <= inside <= 0.97


def test_forecast_of_current_series(spark):
    rising = [100 * 1.01**n * PATTERN[n % 12] for n in range(60)]
    series = {"whole": rising, "ended": rising[:48], "late": rising[:49], "short": [None] * 30 + rising[:30]}
    found = {}
    for r in estimates.sales_forecast(_sales(spark, series)).rows.orderBy("sales_date").collect():
        found.setdefault(r.kind_of_business, []).append(r)
    assert set(found) == {"whole", "late"}
    for rows in found.values():
        assert [r.sales_date for r in rows] == [_month(n) for n in range(60, 72)]
        assert all(r.low <= r.forecast <= r.high for r in rows)
        assert all(abs(r.forecast / (100 * 1.01**n * PATTERN[n % 12]) - 1) < 0.05 for n, r in enumerate(rows, 60))
    assert estimates.sales_forecast(_sales(spark, series).limit(0)).rows.count() == 0


def test_totals_against_their_parts(spark):
    figures = {
        "44": 60, "441": 10, "4411": 4, "4412": 5, "442": 20, "443-444": 30, "444": 12, "x": 1, None: 7,
        "5": 3, "51-52": 1, "52-53": 1, "6": 9, "61": None, "7": 5, "71": 5, "71-70": 99,
    }
    rows = [(_month(0), 2000, code, f"label {code}", v) for code, v in figures.items()] + [(_month(0), 2000, "441", "other", None)]
    rows = [(*r[:4], None if r[4] is None else float(r[4])) for r in rows]
    sales = spark.createDataFrame(rows, SALES.replace("decimal(18,2)", "double"))
    found = components.check_components(
        sales.withColumn("sales", F.col("sales").cast("decimal(18,2)")), run_folder(spark, "components")
    )
    # 44 = 441 + 442 + 443-444 holds, so it isn't listed; 4411 and 4412 lie under 441, 444 under 443-444
    assert {(r.naics_code, r.total_sales, r.parts_sales, r.missing_figures) for r in found.differences.collect()} == {
        ("441", 10, 9, 1), ("443-444", 30, 12, 0),
    }
    assert [r.naics_code for r in found.overlapping.collect()] == ["5"]


def test_stored_summaries_keep_their_bounds_and_are_renewed_by_year(spark):
    rng = np.random.default_rng(5)
    rows = [(dt.date(2000 + n % 3, 1, 1), 2000 + n % 3, None, f"Store {n % 700}", float(round(v, 2))) for n, v in enumerate(rng.lognormal(5, 2, 30_000))]
    sales = spark.createDataFrame(rows, SALES.replace("decimal(18,2)", "double"))
    path = f"{run_folder(spark, 'distribution')}/summaries"
    distribution.store_summaries(sales, path, load=1)
    before = {r.year: r for r in distribution.sales_distribution(distribution.stored_summaries(spark, path)).collect()}
    assert set(before) == {2000, 2001, 2002, None}
    for year, r in before.items():
        values = np.array([v for _, y, _, _, v in rows if year in (None, y)])
        assert r.figures == len(values) and abs(r.businesses / 700 - 1) < 0.05
        for name, q in (("p10", 10), ("p50", 50), ("p90", 90), ("p99", 99)):
            assert np.mean(values < r[name]) * 100 <= q + 1 and np.mean(values <= r[name]) * 100 >= q - 1
    changed = sales.where("year <> 2002").withColumn("sales", F.when(F.col("year") == 2001, F.col("sales") * 10).otherwise(F.col("sales")))
    distribution.store_summaries(changed, path, load=2, years=[2001, 2002])
    after = {r.year: r for r in distribution.sales_distribution(distribution.stored_summaries(spark, path)).collect()}
    assert set(after) == {2000, 2001, None} and after[2000] == before[2000] and after[None].figures == 20_000
    assert math.isclose(after[2001].p50, 10 * before[2001].p50, rel_tol=0.05)
    distribution.store_summaries(sales.limit(0), path + "-none", load=1)
    assert distribution.sales_distribution(distribution.stored_summaries(spark, path + "-none")).count() == 0


def test_trend_as_it_read_at_a_release(spark):
    utc = dt.timezone.utc
    early, late, release = (dt.datetime(2020, m, 1, tzinfo=utc) for m in (1, 3, 2))
    rows = [(_month(n), None, "Inns", 10.0 * n, "f", early, late if n == 3 else None) for n in range(14)]
    rows += [(_month(3), None, "Inns", 90.0, "g", late, None), (_month(14), None, "INNS", 5.0, "g", late, None)]
    rows += [(_month(0), code, "Bars", 1.0, "f", moment, None) for code, moment in (("1", early), ("2", late))]
    history = spark.createDataFrame(rows, "sales_date date, naics_code string, kind_of_business string, sales double, source_file string, valid_from timestamp, valid_to timestamp")
    found, excluded = X.trend_as_of(history, [release, late])
    trend = {(r.as_of.month, r.kind_of_business, r.sales_date): (r.sales, r.rolling_12) for r in found.collect()}
    assert trend[2, "Inns", _month(3)] == (30.0, None) and trend[3, "INNS", _month(3)] == (90.0, None)
    assert trend[2, "Inns", _month(11)] == (110.0, 55.0) and trend[3, "INNS", _month(11)] == (110.0, 60.0)
    assert (2, "Inns", _month(14)) not in trend and trend[3, "INNS", _month(14)] == (5.0, (sum(range(40, 140, 10)) + 90 + 5) / 12)
    assert (2, "Bars", _month(0)) in trend and [(r.as_of.month, r.kind_of_business) for r in excluded.collect()] == [(3, "Bars")]


def test_trends_and_series_left_out_are_computed_once(spark):
    time = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(_month(0), code, label, 1.0, "f", time, None) for code, label in (("1", "Bars"), ("2", "BARS"), ("1", "Inns"))]
    history = spark.createDataFrame(rows, "sales_date date, naics_code string, kind_of_business string, sales double, source_file string, valid_from timestamp, valid_to timestamp")
    found, excluded = X.trend_as_of(history, [time], folder=run_folder(spark, "trends"))
    assert all(df.inputFiles() and all("/trends/part-" in path for path in df.inputFiles()) for df in (found, excluded))
    assert [r.kind_of_business for r in found.collect()] == ["Inns"]
    assert [(r.kind_of_business, r.rows_on_date) for r in excluded.collect()] == [("BARS", 2)]

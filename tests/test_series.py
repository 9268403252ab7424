"""Time-series operators on a hand-made panel with gaps and zeros.

Series A and B over January to August of one year: March lacks A, April lacks both, A has
zeros. April is on no axis, so windows reach across it.
"""

import datetime as dt
import math

import pytest

from monthwise.operators import series as S

A = [100, 110, None, None, 120, 0, 50, 0]
B = [300, 330, 200, None, 280, 100, 150, 0]
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug"]
SCHEMA = (
    "sales_date date, year int, month int, month_name string, naics_code string, "
    "kind_of_business string, sales decimal(18,2)"
)


def _rows(label, code, values, year=2020):
    return [
        (dt.date(year, m + 1, 1), year, m + 1, MONTHS[m], code, label, None if v is None else float(v))
        for m, v in enumerate(values)
    ]


@pytest.fixture(scope="module")
def panel(spark):
    rows = _rows("A", "441", A) + _rows("B", "442", B)
    df = spark.createDataFrame(rows, SCHEMA.replace("decimal(18,2)", "double"))
    return df.withColumn("sales", df["sales"].cast("decimal(18,2)"))


def _by(df, label_col="kind_of_business", value="value"):
    return {(r[label_col], r["sales_date"].month): r[value] for r in df.collect()}


def _close(got, want):
    if want is None:
        return got is None
    if math.isinf(want):
        return got == want
    return got is not None and abs(got - want) < 1e-4


def test_pct_change_on_aligned_axis(panel):
    got = _by(S.pct_change(panel, ["A", "B"]), value="pct_change")
    want_a = [None, 10, None, "x", None, -100, math.inf, -100]
    want_b = [None, 10, -39.3939, "x", 40, -64.2857, 50, -100]
    for label, want in (("A", want_a), ("B", want_b)):
        for m, w in enumerate(want, start=1):
            if w == "x":
                assert (label, m) not in got
            else:
                assert _close(got[(label, m)], w), (label, m, got[(label, m)], w)


def test_contribution_share(panel):
    got = _by(S.contribution_share(panel, ["A", "B"]), value="share_pct")
    want = {"A": [25, 25, None, "x", 30, 0, 25, None], "B": [75, 75, 100, "x", 70, 100, 75, None]}
    for label, values in want.items():
        for m, w in enumerate(values, start=1):
            if w == "x":
                assert (label, m) not in got
            else:
                assert _close(got[(label, m)], w), (label, m)


def test_aligned_rolling_mean_blanks_gaps(panel):
    got = _by(S.rolling_multi_window(panel, ["A", "B"], sizes=(3,)), value="rolling_3")
    want = {
        "A": [None, None, None, "x", None, None, 56.6667, 16.6667],
        "B": [None, None, 276.6667, "x", 270, 193.3333, 176.6667, 83.3333],
    }
    for label, values in want.items():
        for m, w in enumerate(values, start=1):
            if w == "x":
                assert (label, m) not in got
            else:
                assert _close(got[(label, m)], w), (label, m)


def test_observed_rolling_mean_reaches_across_gaps(panel):
    got = {r["sales_date"].month: r["rolling_3"] for r in S.rolling_trend(panel, "A", n=3).collect()}
    assert sorted(got) == [1, 2, 5, 6, 7, 8]
    for m, w in zip([1, 2, 5, 6, 7, 8], [None, None, 110, 76.6667, 56.6667, 16.6667]):
        assert _close(got[m], w)


def test_correlation_and_average_share(panel):
    corr = S.series_correlation(panel, "A", "B").first()
    assert corr["correlation"] == pytest.approx(0.949)
    avg = {r["kind_of_business"]: r["avg_share_pct"] for r in S.average_contribution(panel, ["A", "B"]).collect()}
    assert avg == {"A": 21.0, "B": 82.5}


def test_constant_series_has_no_correlation(spark, panel):
    const = spark.createDataFrame(_rows("C", "443", [5] * 8), SCHEMA.replace("decimal(18,2)", "double"))
    const = const.withColumn("sales", const["sales"].cast("decimal(18,2)"))
    assert S.series_correlation(panel.unionByName(const), "A", "C").first()["correlation"] is None


def test_growth_endpoints_are_shared_and_missing_sorts_last(spark):
    rows = _rows("Early", "1", [10] * 8, 2019) + _rows("Early", "1", [20] * 8, 2020)
    rows += _rows("Late", "2", [5] * 8, 2020)
    rows += _rows("Zero", "3", [0] * 8, 2019) + _rows("Zero", "3", [1] * 8, 2020)
    df = spark.createDataFrame(rows, SCHEMA.replace("decimal(18,2)", "double"))
    df = df.withColumn("sales", df["sales"].cast("decimal(18,2)"))
    ranked = S.growth_ranking(df, ["Early", "Late", "Zero"]).collect()
    assert [r["kind_of_business"] for r in ranked] == ["Zero", "Early", "Late"]
    assert ranked[0]["growth_pct"] == math.inf
    assert ranked[1]["growth_pct"] == pytest.approx(100.0)
    assert ranked[2]["growth_pct"] is None
    assert [r["rank_no"] for r in ranked] == [1, 2, 3]


def test_labels_match_ignoring_case_and_accents(spark, panel):
    odd = spark.createDataFrame(_rows("café", "9", [1] * 8, 2021), SCHEMA.replace("decimal(18,2)", "double"))
    odd = odd.withColumn("sales", odd["sales"].cast("decimal(18,2)"))
    rows = S.multi_series_select(panel.unionByName(odd), ["CAFE", "a"]).collect()
    assert {r["kind_of_business"] for r in rows} == {"CAFE", "a"}
    assert len(rows) == 8 + 6


def test_two_codes_under_one_label_fail_aligned_jobs(spark, panel):
    extra = spark.createDataFrame(_rows("A", "999", [1] * 8), SCHEMA.replace("decimal(18,2)", "double"))
    extra = extra.withColumn("sales", extra["sales"].cast("decimal(18,2)"))
    both = panel.unionByName(extra)
    with pytest.raises(Exception, match="two non-NULL rows"):
        S.pct_change(both, ["A", "B"]).collect()
    with pytest.raises(Exception, match="two non-NULL rows"):
        S.rolling_trend(both, "A").collect()
    # Annual totals add the two codes together instead.
    totals = {r["kind_of_business"]: r["yearly_sales"] for r in S.annual_totals(both, ["A"]).collect()}
    assert float(totals["A"]) == sum(v for v in A if v) + 8


def test_all_series_excludes_repeated_dates(spark, panel):
    extra = spark.createDataFrame(_rows("a", "999", [1] * 8), SCHEMA.replace("decimal(18,2)", "double"))
    extra = extra.withColumn("sales", extra["sales"].cast("decimal(18,2)"))
    result = S.all_series_pct_change(panel.unionByName(extra))
    assert {r["kind_of_business"] for r in result.rows.collect()} == {"B"}
    assert {r["kind_of_business"] for r in result.excluded.collect()} == {"A"}


def _sales(spark, rows):
    """Rows of (label, year, month, sales), each on the first of its month."""
    full = [(dt.date(y, m, 1), y, m, "", None, label, v) for label, y, m, v in rows]
    df = spark.createDataFrame(full, SCHEMA.replace("decimal(18,2)", "double"))
    return df.withColumn("sales", df["sales"].cast("decimal(18,2)"))


def test_change_from_a_year_earlier_ignores_neighbouring_months(spark):
    rows = [("A", 2020, 1, 100.0), ("A", 2020, 3, 0.0), ("A", 2021, 1, 150.0), ("A", 2021, 2, 9.0),
            ("A", 2021, 3, -5.0), ("A", 2022, 3, None), ("A", 2023, 3, 7.0), ("B", 2020, 1, 1.0), ("b", 2020, 1, 2.0)]
    result = S.all_series_yoy_change(_sales(spark, rows))
    got = {(r["sales_date"].year, r["sales_date"].month): r["yoy_pct"] for r in result.rows.collect()}
    assert got == {(2020, 1): None, (2020, 3): None, (2021, 1): 50.0, (2021, 2): None, (2021, 3): -math.inf,
                   (2023, 3): None}
    assert [(r[0], r["rows_on_date"]) for r in result.excluded.collect()] == [("B", 2)]


def test_seasonal_adjustment_removes_a_pure_yearly_pattern(spark):
    # December sells twice the level of 120, January nothing beyond half of it
    pattern = [60.0] + [120.0] * 10 + [180.0]
    rows = [("A", y, m, pattern[m - 1]) for y in (2020, 2021, 2022) for m in range(1, 13)]
    rows += [("Short", 2020, m, 10.0) for m in range(1, 13)]
    got = S.seasonal_adjustment(_sales(spark, rows)).rows.collect()
    a = [r for r in got if r[0] == "A"]
    assert len(a) == 36 and all(math.isclose(r["adjusted_sales"], 120.0) for r in a)
    assert sum(r["trend"] is None for r in a) == 12
    assert all(math.isclose(r["trend"], 120.0) for r in a if r["trend"] is not None)
    assert all(r["seasonal_factor"] is None and r["adjusted_sales"] is None for r in got if r[0] == "Short")


def test_annual_share_of_a_total(spark):
    from monthwise.operators.checks import CheckFailed

    sales = _sales(spark, [("Total", 2020, 1, 200.0), ("total", 2020, 2, 200.0), ("A", 2020, 5, 100.0),
                           ("A", 2021, 1, 3.0), ("Total", 2022, 1, 0.0), ("A", 2022, 1, 3.0), ("C", 2020, 1, None)])
    got = {(r["year"], r["kind_of_business"]): r["share_pct"] for r in S.annual_share(sales, "TOTAL").collect()}
    assert got == {(2020, "Total"): 100.0, (2020, "A"): 25.0, (2021, "A"): None, (2022, "Total"): None,
                   (2022, "A"): math.inf}
    with pytest.raises(CheckFailed):
        S.annual_share(sales, "C")

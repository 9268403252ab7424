"""Aligned-axis operators against a brute-force pandas panel on random series with gaps,
zeros and months missing from every series."""

import datetime as dt
import math

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from monthwise.operators import series as S

SCHEMA = (
    "sales_date date, year int, month int, month_name string, naics_code string, "
    "kind_of_business string, sales double"
)
LABELS = ["A", "B", "C"]
value = st.one_of(st.none(), st.just(0), st.integers(min_value=-50, max_value=500))
panels = st.lists(st.tuples(value, value, value), min_size=3, max_size=14)


def _frame(spark, panel):
    rows = []
    for i, values in enumerate(panel):
        d = dt.date(2020 + i // 12, i % 12 + 1, 1)
        for label, v in zip(LABELS, values):
            rows.append((d, d.year, d.month, "x", label, label, None if v is None else float(v)))
    df = spark.createDataFrame(rows, SCHEMA)
    return df.withColumn("sales", df["sales"].cast("decimal(18,2)"))


def _wide(panel):
    dates = [dt.date(2020 + i // 12, i % 12 + 1, 1) for i in range(len(panel))]
    wide = pd.DataFrame(panel, columns=LABELS, index=dates, dtype="float64")
    return wide.dropna(how="all")


def _ratio(n, d):
    with np.errstate(divide="ignore", invalid="ignore"):
        out = n / d
    return out.replace({np.nan: None})


def _same(got, want):
    if want is None or (isinstance(want, float) and math.isnan(want)):
        return got is None
    if math.isinf(want):
        return got == want
    return got is not None and math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)


def _check(df, column, expected):
    got = {(r["kind_of_business"], r["sales_date"]): r[column] for r in df.collect()}
    assert set(got) == {(label, d) for d in expected.index for label in LABELS}
    for d in expected.index:
        for label in LABELS:
            assert _same(got[(label, d)], expected.loc[d, label]), (column, label, d, got[(label, d)], expected.loc[d, label])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(panel=panels)
def test_aligned_operators_match_pandas(spark, panel):
    wide = _wide(panel)
    df = _frame(spark, panel)
    if wide.empty:
        assert S.series_align(df, LABELS).count() == 0
        return
    prev = wide.shift(1)
    pct = ((_ratio(wide, prev).astype("float64") - 1) * 100).astype("object")
    pct = pct.where(~(wide.isna() | prev.isna()), None)
    _check(S.pct_change(df, LABELS), "pct_change", pct)
    total = wide.sum(axis=1, min_count=1)
    share = (_ratio(wide, pd.DataFrame({c: total for c in LABELS})).astype("float64") * 100).astype("object")
    share = share.where(~wide.isna(), None)
    _check(S.contribution_share(df, LABELS), "share_pct", share)
    rolled = wide.rolling(3).mean().astype("object")
    _check(S.rolling_multi_window(df, LABELS, sizes=(3,)), "rolling_3", rolled)

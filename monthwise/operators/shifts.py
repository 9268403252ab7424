"""Where series leave their usual course: single unusual months and lasting shifts.

Both work on seasonally adjusted sales, one row per series and date.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.operators.series import DATE, LABEL, SALES

#: Rows that a segment of a series has at least; series of less than two segments are left out.
SEGMENT_ROWS = 12
#: Series whose months are compared together.
TOGETHER = 256


def _medians(values: np.ndarray) -> np.ndarray:
    """The median of each row's numbers; NaN stands for none."""
    ordered, size = np.sort(values, axis=1), np.isfinite(values).sum(axis=1)
    row = np.arange(len(values))
    return (ordered[row, (size - 1) // 2] + ordered[row, size // 2]) / 2


def _near_rows(values: np.ndarray, series: np.ndarray, near: int) -> np.ndarray:
    """Each row's value with those of up to ``near`` rows before and after it in its series, else NaN."""
    at = np.arange(len(values))[:, None] + np.arange(-near, near + 1)
    inside = np.clip(at, 0, len(values) - 1)
    return np.where((at == inside) & (series[inside] == series[:, None]), values[inside], np.nan)


def unusual_months(adjusted: DataFrame, near: int = 6, spreads: float = 5.0) -> DataFrame:
    """Months whose adjusted sales are far from the median of the months around them.

    A month is compared with up to ``near`` observed ones before and after it. The median distance from
    their median, scaled to a standard deviation, is the spread, so that one outlier doesn't hide the
    next. Differences of up to 1% never count. A series is one row with all its months, as the calendar
    bounds them.
    """
    fields = {DATE: "dates", SALES: "figures", "adjusted_sales": "values", "seasonal_factor": "factors"}
    months = F.sort_array(F.collect_list(F.struct(*fields))).alias("_months")
    series = adjusted.where(F.col("adjusted_sales").isNotNull()).groupBy(LABEL).agg(months)
    series = series.select(LABEL, *[F.col(f"_months.{field}").alias(name) for field, name in fields.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(n, TOGETHER) for b in batches for n in range(0, b.num_rows, TOGETHER)):
            row = np.repeat(np.arange(batch.num_rows), batch.column("dates").value_lengths().to_numpy(zero_copy_only=False))
            values, factors = (batch.column(n).flatten().to_numpy(zero_copy_only=False) for n in ("values", "factors"))
            around = _near_rows(values, row, near)
            usual = _medians(around)
            spread = 1.4826 * _medians(np.abs(around - usual[:, None]))
            apart = values - usual
            far = np.flatnonzero((np.abs(apart) > spreads * spread) & (np.abs(apart) > 0.01 * np.abs(usual)))
            with np.errstate(divide="ignore"):
                deviations = apart[far] / spread[far]
            found = pa.array(far)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(LABEL).take(pa.array(row[far])),
                    *(batch.column(n).flatten().take(found) for n in ("dates", "figures")),
                    *map(pa.array, (usual[far] * factors[far], deviations)),
                ],
                [LABEL, DATE, SALES, "usual_sales", "deviations"],
            )

    amount = adjusted.schema[SALES].dataType.simpleString()
    return series.mapInArrow(run, f"{LABEL} string, {DATE} date, {SALES} {amount}, usual_sales double, deviations double")


def cheapest_cut(x: np.ndarray, y: np.ndarray, penalty: float) -> list[int]:
    """Where to cut rows into segments, each close to a line of its own: the segments' starts, and the end.

    A segment costs its squared distances from its line and ``penalty``. The best cut of the rows up to
    each row follows from the best ones before it.
    """
    x, y, size = x - x.mean(), y - y.mean(), len(x)
    sums = [np.r_[0.0, np.cumsum(v)] for v in (np.ones(size), x, y, x * x, x * y, y * y)]
    n, sx, sy, sxx, sxy, syy = (s[None, :] - s[:, None] for s in sums)  # from row i up to row j
    n = np.maximum(n, 1)
    slope_part = (sxy - sx * sy / n) ** 2 / np.maximum(sxx - sx * sx / n, 1e-9)
    cost = np.maximum(syy - sy * sy / n - slope_part, 0) + penalty
    best, start = np.full(size + 1, np.inf), np.zeros(size + 1, int)
    best[0] = 0
    for end in range(SEGMENT_ROWS, size + 1):
        options = best[: end - SEGMENT_ROWS + 1] + cost[: end - SEGMENT_ROWS + 1, end]
        start[end] = options.argmin()
        best[end] = options[start[end]]
    cuts = [size]
    while cuts[-1]:
        cuts.append(int(start[cuts[-1]]))
    return cuts[::-1]


def _segments(label: str, dates: np.ndarray, values: np.ndarray) -> Iterator[tuple]:
    x, y = dates.astype("datetime64[M]").astype(float), np.log(values)
    noise = max(float(np.mean(np.diff(y) ** 2)) / 2, 1e-6)
    cuts = cheapest_cut(x, y, 3 * math.log(len(y)) * noise)
    before = None
    for low, high in zip(cuts, cuts[1:]):
        middle = x[low:high].mean()
        apart = x[low:high] - middle
        slope = float(apart @ y[low:high] / max(apart @ apart, 1e-9))
        line = lambda at, level=float(y[low:high].mean()), slope=slope, middle=middle: level + slope * (at - middle)
        shift = None if before is None else math.expm1(line(x[low]) - before(x[low])) * 100
        yield label, dates[low].item(), dates[high - 1].item(), high - low, math.expm1(12 * slope) * 100, shift
        before = line


def level_shifts(adjusted: DataFrame) -> DataFrame:
    """Every series as segments of steady growth, with the jump from each to the next.

    Series are cut where their logarithm leaves its line, if that saves more than further segments cost;
    the price follows the noise between neighbouring months. Sales of 0 or less are left out, and so
    are series of under 24 other months. A series is one row with all its months, as the calendar bounds them.
    """
    months = F.sort_array(F.collect_list(F.struct(DATE, "adjusted_sales")))
    series = adjusted.where("adjusted_sales > 0").groupBy(LABEL).agg(months.alias("_months"))
    series = series.where(F.size("_months") >= 2 * SEGMENT_ROWS).select(
        LABEL, F.col(f"_months.{DATE}").alias("dates"), F.col("_months.adjusted_sales").alias("values")
    )
    names = [LABEL, "start_date", "end_date", "months", "growth_pct", "shift_pct"]
    types = [pa.string(), pa.date32(), pa.date32(), pa.int64(), pa.float64(), pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                segment
                for label, dates, values in zip(*(batch.column(n) for n in (LABEL, "dates", "values")))
                for segment in _segments(label.as_py(), dates.values.to_numpy(zero_copy_only=False), values.values.to_numpy(zero_copy_only=False))
            ]
            columns = zip(*found) if found else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names)

    return series.mapInArrow(
        run, f"{LABEL} string, start_date date, end_date date, months long, growth_pct double, shift_pct double"
    )

"""Estimates of figures that are missing or yet to come, for every series.

Each series is gathered into one row with its dates and figures, whose number the calendar bounds.
The logarithms of its figures above 0 follow :mod:`monthwise.operators.level_model`. A series most of
whose figures aren't above 0 has no such model: its median and the range of its figures stand in.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.operators.level_model import follow_levels
from monthwise.operators.ordering import bring_together
from monthwise.operators.series import DATE, LABEL, SALES, SeriesResult, excluded_series, series_dates

#: Figures that a series needs for an estimate.
LEAST_FIGURES = 36
#: Months that a forecast covers.
HORIZON = 12
#: Series whose levels are followed together.
TOGETHER = 256


def gathered_series(per_date: DataFrame, names: DataFrame) -> DataFrame:
    """One row per series with one value per date: its name, ``dates``, and ``figures`` and the same ``amounts`` by date.

    A series' dates lie in many files, so they are brought together before they are gathered; lists begun in
    every file would be held and sorted there, only to be moved and joined.
    """
    figure = F.when(F.col("_n") == 1, F.col(SALES))
    pairs = F.sort_array(F.collect_list(F.struct(DATE, figure.alias(SALES), figure.cast("double").alias("amount"))))
    rows = bring_together(per_date, "series").groupBy("series").agg(F.max("_n").alias("_most"), pairs.alias("_pairs")).where("_most <= 1")
    fields = {"dates": DATE, "figures": SALES, "amounts": "amount"}
    return rows.join(names, "series").select(LABEL, *[F.col(f"_pairs.{field}").alias(name) for name, field in fields.items()])


def _month(dates: np.ndarray) -> np.ndarray:
    return dates.astype("datetime64[M]").astype(int)


class Estimates:
    """Series in a matrix with a column per month, and estimates with bounds for every month of it."""

    def __init__(self, batch: pa.RecordBatch, ahead: int = 0, last: int | None = None) -> None:
        dates, figures = batch.column("dates"), batch.column("figures")
        self.row = np.repeat(np.arange(len(dates)), dates.value_lengths().to_numpy(zero_copy_only=False))
        self.dates, self.figures = dates.flatten(), figures.flatten()
        months = _month(self.dates.to_numpy(zero_copy_only=False))
        self.first = months.min()
        width = max(months.max(), months.max() if last is None else last) - self.first + 1
        self.column = months - self.first
        self.known = np.full((len(dates), width + ahead), np.nan)
        self.known[self.row, self.column] = batch.column("amounts").flatten().to_numpy(zero_copy_only=False)
        self._estimate()

    def _estimate(self) -> None:
        count = np.isfinite(self.known).sum(axis=1)
        above = np.where(self.known > 0, self.known, np.nan)
        levels = follow_levels(np.log(above))
        with np.errstate(over="ignore"):
            self.mean, self.low, self.high = (np.exp(levels.mean + sign * levels.spread) for sign in (0, -1, 1))
        for row in np.flatnonzero(2 * np.isfinite(above).sum(axis=1) < np.maximum(count, 1)):
            figures = self.known[row][np.isfinite(self.known[row])]
            if figures.size:
                self.low[row], self.mean[row], self.high[row] = np.quantile(figures, [0.05, 0.5, 0.95])
        self.enough = count >= LEAST_FIGURES


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(n, TOGETHER) for batch in batches for n in range(0, batch.num_rows, TOGETHER))


def suppressed_sales(sales: DataFrame, folder: str | None = None) -> SeriesResult:
    """Every series from its first to its last figure, with estimates where a figure is missing.

    ``filled_sales``, ``low`` and ``high`` equal a known figure. Elsewhere the true one is expected
    between ``low`` and ``high`` in nine of ten cases; all three are NULL in series of under 36 figures.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            found = Estimates(batch)
            known = np.isfinite(found.known)
            first, last = known.argmax(axis=1), known.shape[1] - 1 - known[:, ::-1].argmax(axis=1)
            row, column = found.row, found.column
            inside = known.any(axis=1)[row] & (column >= first[row]) & (column <= last[row])
            row, column = row[inside], column[inside]
            observed = known[row, column]
            missing = ~observed & ~found.enough[row]
            values = [np.where(observed, found.known[row, column], x[row, column]) for x in (found.mean, found.low, found.high)]
            kept = pa.array(inside)
            yield pa.RecordBatch.from_arrays(
                [batch.column(LABEL).take(pa.array(row)), found.dates.filter(kept), found.figures.filter(kept), *(pa.array(v, mask=missing) for v in values)],
                [LABEL, DATE, SALES, "filled_sales", "low", "high"],
            )

    per_date, names = series_dates(sales, folder)
    amount = sales.schema[SALES].dataType.simpleString()
    schema = f"{LABEL} string, {DATE} date, {SALES} {amount}, filled_sales double, low double, high double"
    return SeriesResult(gathered_series(per_date, names).mapInArrow(run, schema), excluded_series(per_date, names))


def sales_forecast(sales: DataFrame, folder: str | None = None) -> SeriesResult:
    """The twelve months after the table's last figure, for every series that is still current.

    A series is current if it has a figure in the twelve months up to then; it needs 36 in all. The true
    figure is expected between ``low`` and ``high`` in nine of ten cases.
    """
    per_date, names = series_dates(sales, folder)
    latest: dt.date | None = per_date.where("_n > 0").agg(F.max(DATE)).first()[0]
    last = 0 if latest is None else latest.year * 12 + latest.month - 1 - 1970 * 12

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            found = Estimates(batch, HORIZON, last)
            end = last - found.first + 1
            current = np.isfinite(found.known[:, max(end - 12, 0) : end]).any(axis=1) & found.enough
            rows = np.flatnonzero(current)
            months = np.tile(np.arange(last + 1, last + 1 + HORIZON), len(rows)).astype("datetime64[M]").astype("datetime64[D]")
            values = [x[rows, end : end + HORIZON].ravel() for x in (found.mean, found.low, found.high)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(LABEL).take(pa.array(np.repeat(rows, HORIZON))), pa.array(months), *map(pa.array, values)],
                [LABEL, DATE, "forecast", "low", "high"],
            )

    schema = f"{LABEL} string, {DATE} date, forecast double, low double, high double"
    return SeriesResult(gathered_series(per_date, names).mapInArrow(run, schema), excluded_series(per_date, names))

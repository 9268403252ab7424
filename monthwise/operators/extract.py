"""Typing and checking delivered long-format extract lines.

An extract line carries the five interchange fields as text plus where it came from
(``source_file``, ``file_time``, ``line_no``). One file version, ``(source_file,
file_time)``, is one load batch: a batch is accepted or rejected whole. Exactly repeated
lines (a file delivered twice) count once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.calendar import month_abbreviation, month_name, month_number, period_date
from monthwise.functions.numbers import amount, amount_out_of_range, strict_year
from monthwise.functions.text import is_blank, label_key, missing_to_null, strip
from monthwise.operators.ordering import bring_together
from monthwise.sources.tables import write_once

LINE = ["source_file", "file_time", "line_no"]
BATCH = ["source_file", "file_time"]
LOAD_COLUMNS = ["sales_date", "year", "month", "month_name", "naics_code", "kind_of_business", "sales"]

# Batch rejection reasons, in the order they are checked.
REASONS = ("bad year", "bad month", "blank label", "sales out of range", "duplicate key")


def distinct_lines(extract: DataFrame) -> DataFrame:
    """Drop exact repeats. Lines that differ in any field all stay, whatever their number."""
    return bring_together(extract, *extract.columns).dropDuplicates()


def canonical_project(extract: DataFrame) -> DataFrame:
    """Rename to load names, strip labels, keep the load fields as text."""
    return extract.select(
        *LINE,
        F.col("year"),
        F.col("month").alias("month_name"),
        F.col("naics_code"),
        strip("kind_of_business").alias("kind_of_business"),
        F.col("sales"),
    )


def month_fields(extract: DataFrame) -> DataFrame:
    name = month_name("month")
    return extract.select(*LINE, name.alias("month_name"), month_number(name).alias("month"))


def year_fields(extract: DataFrame) -> DataFrame:
    year = strict_year("year")
    return extract.select(*LINE, year.alias("year"), year.isNotNull().alias("year_valid"))


def amount_fields(extract: DataFrame) -> DataFrame:
    return extract.select(*LINE, amount("sales").alias("sales"), amount_out_of_range("sales").alias("out_of_range"))


def period_fields(extract: DataFrame) -> DataFrame:
    month = month_number(month_name("month"))
    return extract.select(*LINE, period_date(strict_year("year"), month).alias("sales_date"))


def bad_months(extract: DataFrame) -> DataFrame:
    """Distinct normalized month values that are not Jan..Dec (NULL included)."""
    name = month_name("month")
    return extract.select(name.alias("month_value")).filter(month_number(name).isNull()).distinct()


def blank_label_lines(extract: DataFrame) -> DataFrame:
    return distinct_lines(extract).filter(is_blank("kind_of_business")).select(*LINE, "kind_of_business")


def typed_lines(extract: DataFrame) -> DataFrame:
    """Every distinct line with typed load fields and the per-line check flags."""
    name = month_name("month")
    year = strict_year("year")
    month = month_number(name)
    label = strip(missing_to_null("kind_of_business"))
    return distinct_lines(extract).select(
        *LINE,
        period_date(year, month).alias("sales_date"),
        year.alias("year"),
        month.alias("month"),
        month_abbreviation(month).alias("month_name"),
        missing_to_null("naics_code").alias("naics_code"),
        label.alias("kind_of_business"),
        amount("sales").alias("sales"),
        year.isNull().alias("_bad_year"),
        month.isNull().alias("_bad_month"),
        is_blank("kind_of_business").alias("_blank_label"),
        amount_out_of_range("sales").alias("_out_of_range"),
    )


def _first_reason(flags: dict[str, Column]) -> Column:
    expr = F.lit(None).cast("string")
    for reason in reversed(REASONS):
        expr = F.when(flags[reason], F.lit(reason)).otherwise(expr)
    return expr


def batch_audit(typed: DataFrame) -> DataFrame:
    """Per file version: distinct lines, NULL sales, accepted flag and first failing reason."""
    key = [*BATCH, "sales_date", "naics_code", "kind_of_business"]
    repeats = (
        bring_together(typed.select(*key), *key).groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*BATCH)
        .agg(F.max(F.col("_n")).alias("_max_key_rows"))
    )
    per_batch = typed.groupBy(*BATCH).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("sales").isNull()).alias("null_sales"),
        F.max(F.col("_bad_year").cast("int")).alias("_y"),
        F.max(F.col("_bad_month").cast("int")).alias("_m"),
        F.max(F.col("_blank_label").cast("int")).alias("_l"),
        F.max(F.col("_out_of_range").cast("int")).alias("_o"),
    )
    audit = per_batch.join(repeats, BATCH)
    reason = _first_reason(
        {
            "bad year": F.col("_y") == 1,
            "bad month": F.col("_m") == 1,
            "blank label": F.col("_l") == 1,
            "sales out of range": F.col("_o") == 1,
            "duplicate key": F.col("_max_key_rows") > 1,
        }
    )
    return audit.select(*BATCH, "rows", "null_sales", reason.isNull().alias("accepted"), reason.alias("reason"))


def accepted_lines(typed: DataFrame, audit: DataFrame) -> DataFrame:
    """Typed lines of accepted batches. The audit has one row per file version; adaptive
    execution broadcasts it once measured small, else this is a shuffle join."""
    ok = audit.filter("accepted").select(*BATCH)
    return typed.join(ok, BATCH, "left_semi")


def prepare_load(extract: DataFrame) -> DataFrame:
    """Typed, validated load rows of every accepted batch."""
    typed = typed_lines(extract)
    rows = accepted_lines(typed, batch_audit(typed))
    return rows.select(*BATCH, *LOAD_COLUMNS)


def latest_per_key(rows: DataFrame, key: list[Column | str], together: list[Column | str] | None = None) -> DataFrame:
    """The row with the latest ``file_time`` per key, ties to the higher ``line_no``.

    Deliveries mostly bring keys of their own, so rows are brought together by key first and
    sorted once there, by a hash of the key, which rarely leaves texts to compare. ``together`` names the
    part of the key by which the result is grouped next, so that it needn't move again.
    """
    value_cols = list(rows.columns)
    latest = F.max(F.struct(F.col("file_time"), F.col("line_no"), *[F.col(c).alias(f"v_{c}") for c in value_cols]))
    picked = rows.repartition(*(together or key)).groupBy(F.xxhash64(*key).alias("_hash"), *key).agg(latest.alias("_w"))
    return picked.select(*[F.col(f"_w.v_{c}").alias(c) for c in value_cols])


def revision_history(rows: DataFrame) -> DataFrame:
    """Every figure delivered per natural key with the time it was valid.

    ``rows`` are typed lines of accepted file versions. Of the lines that deliver a key at one time
    the highest line number counts, then the later file name. A delivery that repeats the figure
    before it adds nothing; any other one ends that figure's validity and starts its own. Lines are
    sorted once, by a hash of their key, which rarely leaves texts to compare.
    """
    key = ["sales_date", "naics_code", "_key"]
    last = F.max(F.struct("line_no", "source_file", "kind_of_business", "sales")).alias("_last")
    together = rows.withColumn("_key", label_key("kind_of_business")).repartition(*key)
    figures = together.groupBy(F.xxhash64(*key).alias("_hash"), *key, "file_time").agg(last)
    figures = figures.select("_hash", *key, F.col("file_time").alias("valid_from"), "_last.*")
    in_time = Window.partitionBy("_hash", *key).orderBy("valid_from")
    repeats = (F.row_number().over(in_time) > 1) & F.lag("sales").over(in_time).eqNullSafe(F.col("sales"))
    changes = figures.withColumn("_repeats", repeats).filter(~F.col("_repeats"))
    valid_to = F.lead("valid_from").over(in_time).alias("valid_to")
    return changes.select("sales_date", "naics_code", "kind_of_business", "sales", "source_file", "valid_from", valid_to)


def as_of(history: DataFrame, moments: Sequence[dt.datetime]) -> DataFrame:
    """The figures of a revision history that were valid at each of ``moments`` (column ``as_of``).

    ``moments`` is a short parameter list; a figure is repeated only for those it was valid at.
    """
    times = F.array(*[F.lit(m) for m in moments])
    valid = F.filter(times, lambda t: (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))
    return history.select(F.explode(valid).alias("as_of"), *history.columns)


def trend_as_of(
    history: DataFrame, moments: Sequence[dt.datetime], n: int = 12, folder: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Every series with its trailing mean of ``n`` figures, as it read at each of ``moments``.

    Also returns the series left out at a moment because two figures of theirs shared a date then,
    with those dates. What was delivered after a moment has no influence on its rows.

    Figures are brought together by series and sorted once, by a hash of it, before they are repeated
    for the moments. With a ``folder`` they are written there first, so that the rows and the series
    left out don't each go through the whole history.
    """
    figures = history.withColumn("series", label_key("kind_of_business")).repartition("series")
    series = ["_hash", "as_of", "series"]
    by_date = as_of(figures, moments).groupBy(F.xxhash64("as_of", "series").alias("_hash"), *series[1:], "sales_date").agg(
        F.count("sales").alias("rows_on_date"), F.max("sales").alias("sales"), F.min("kind_of_business").alias("_spelling")
    )
    whole = Window.partitionBy(*series)
    named = by_date.withColumns({"kind_of_business": F.min("_spelling").over(whole), "_most": F.max("rows_on_date").over(whole)})
    last = whole.orderBy("sales_date").rowsBetween(1 - n, 0)
    mean = F.when(F.count("sales").over(last) == n, F.sum("sales").over(last).cast("double") / n)
    trends = named.where("rows_on_date > 0").withColumn(f"rolling_{n}", mean)
    trends = trends.select("as_of", "kind_of_business", "sales_date", "sales", f"rolling_{n}", "rows_on_date", "_most")
    if folder is not None:
        trends = write_once(trends, folder, "trends")
    repeated = trends.where("rows_on_date > 1").select("as_of", "kind_of_business", "sales_date", "rows_on_date")
    return trends.where("_most = 1").drop("rows_on_date", "_most"), repeated

"""Published totals against the sum of their parts, by the hierarchy of industry codes.

A code of digits covers all codes that begin with it; two equally long ones joined by a hyphen cover all
that begin with a number from the first to the second. The codes in the table are few next to its rows,
and only they are compared with each other; the figures are added up by code and date before that.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.sources.tables import write_once

CODE, DATE, SALES = "naics_code", "sales_date", "sales"


class ComponentCheck(NamedTuple):
    differences: DataFrame
    overlapping: DataFrame


def code_ranges(codes: DataFrame) -> DataFrame:
    """The codes that cover something, each with its ``first`` and ``last`` number of equal length."""
    first = F.regexp_extract(CODE, r"^([0-9]+)(-[0-9]+)?$", 1)
    second = F.regexp_extract(CODE, r"^[0-9]+-([0-9]+)$", 1)
    rows = codes.select(CODE, first.alias("first"), F.when(second == "", first).otherwise(second).alias("last")).distinct()
    single = ~F.contains(F.col(CODE), F.lit("-"))
    ordered = (F.length("first") == F.length("last")) & (F.col("first") < F.col("last"))
    return rows.where((F.col("first") != "") & (single | ordered))


def codes_below(ranges: DataFrame) -> DataFrame:
    """Each code (``total``) with every code that lies under it (``part``, ``first``, ``last``).

    All numbers of a range share their leading digits. A code meets only those whose numbers have
    a length and leading digits that its own numbers have too.
    """
    length = F.length("first")
    digits = F.sequence(F.lit(0), length)
    shared = F.array_max(F.filter(digits, lambda n: F.substr("first", F.lit(1), n) == F.substr("last", F.lit(1), n)))
    totals = ranges.select(
        F.col(CODE).alias("total"), F.col("first").alias("low"), F.col("last").alias("high"),
        length.alias("length"), F.substr("first", F.lit(1), shared).alias("lead"),
    )
    parts = ranges.select(F.col(CODE).alias("part"), "first", "last", F.explode(F.sequence(F.lit(1), length)).alias("length"))
    parts = parts.withColumn("lead_length", F.explode(F.sequence(F.lit(0), F.col("length"))))
    parts = parts.withColumn("lead", F.substr("first", F.lit(1), F.col("lead_length")))
    met = totals.join(parts, ["length", "lead"]).where("total <> part")
    covered = (F.substr("first", F.lit(1), F.col("length")) >= F.col("low")) & (F.substr("last", F.lit(1), F.col("length")) <= F.col("high"))
    return met.where(covered).select("total", "part", "first", "last")


def total_parts(below: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The parts of each total (those ``below`` it but no other part), and the totals whose parts overlap."""
    deeper = below.alias("a").join(below.alias("b"), F.col("a.part") == F.col("b.total")).select("a.total", "b.part").distinct()
    parts = below.join(deeper, ["total", "part"], "left_anti")
    # As texts, a part's numbers lie from its first one up to its last one with anything behind it.
    before = Window.partitionBy("total").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.max(F.concat("last", F.lit(":"))).over(before)
    overlapping = parts.withColumn("_reach", reach).where("first < _reach").select("total").distinct()
    return parts.join(overlapping, "total", "left_anti").select("total", "part"), overlapping.withColumnRenamed("total", CODE)


def check_components(sales: DataFrame, folder: str) -> ComponentCheck:
    """Dates on which the parts of a total don't add up to it, and totals left out as their parts overlap.

    ``missing_figures`` counts the rows of the total and its parts without sales on the date. Dates on
    which one side has no figures at all aren't compared, nor are rows without a code of digits. The
    hierarchy of the codes is written to ``folder`` once, as several steps read it.
    """
    figures = sales.where(F.col(CODE).rlike("^[0-9]")).groupBy(CODE, DATE).agg(
        F.sum(SALES).alias("total_sales"), F.count_if(F.col(SALES).isNull()).alias("missing")
    )
    ranges = write_once(code_ranges(sales.select(CODE).distinct()), folder, "codes")
    parts, overlapping = total_parts(write_once(codes_below(ranges), folder, "below"))
    added = parts.join(figures, F.col("part") == F.col(CODE)).groupBy(F.col("total").alias(CODE), DATE).agg(
        F.sum("total_sales").cast("decimal(28,2)").alias("parts_sales"), F.sum("missing").alias("parts_missing")
    )
    differences = figures.join(added, [CODE, DATE]).where("total_sales <> parts_sales")
    missing = (F.col("missing") + F.col("parts_missing")).alias("missing_figures")
    return ComponentCheck(
        differences.select(CODE, DATE, F.col("total_sales").cast("decimal(28,2)").alias("total_sales"), "parts_sales", missing), overlapping
    )

"""Removing boilerplate lines: those that a large share of a site's pages repeat.

Copies of a page say nothing about its lines, so equal texts count as one page. Near copies can't be
told from pages that are mostly boilerplate by their lines; there, one page may keep each line, so
that no text is lost whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.llm.tables import materialize
from monthwise.sources.tables import run_folder


def _line_key(line: Column) -> Column:
    """Lines are equal if they are without outer white space; 0 stands for blank ones."""
    bare = F.btrim(line, F.lit(" \t\r\f\v"))
    return F.when(bare == "", F.lit(0).cast("long")).otherwise(F.xxhash64(bare))


def _holding(page: Column, key: Column) -> Column:
    """Stands for a line on a page."""
    return F.xxhash64(page, key)


def boilerplate_lines(docs: DataFrame, site_col: str, text_col: str, max_share: float, min_pages: int) -> DataFrame:
    """``site``, ``pages`` (its number of different pages), ``lines`` and ``firsts``.

    ``lines`` has the keys of its boilerplate lines: those that more than ``max_share`` of the site's
    different pages hold, and at least ``min_pages``. A site has at most its mean number of lines per
    page divided by ``max_share``. ``firsts`` has a ``_holding`` for each: that of the page with the
    smallest hash among those that hold it.
    """
    pages = docs.select(
        F.col(site_col).alias("site"),
        F.xxhash64(text_col).alias("page"),
        F.array_distinct(F.transform(F.split(F.col(text_col), "\n"), _line_key)).alias("keys"),
    ).distinct()
    totals = pages.groupBy(F.col("site").alias("of_site")).agg(F.count(F.lit(1)).alias("pages"))
    counts = (
        pages.select("site", "page", F.explode("keys").alias("key"))
        .where("key <> 0")
        .groupBy("site", "key")
        .agg(F.count(F.lit(1)).alias("holders"), F.min("page").alias("first"))
        .where(F.col("holders") >= min_pages)
    )
    return (
        counts.join(totals, F.col("site").eqNullSafe(F.col("of_site")))
        .where(F.col("holders") > max_share * F.col("pages"))
        .groupBy("site", "pages")
        .agg(F.collect_set("key").alias("lines"), F.collect_set(_holding(F.col("first"), F.col("key"))).alias("firsts"))
    )


def drop_boilerplate_lines(
    docs: DataFrame,
    site_col: str = "source",
    text_col: str = "text",
    max_share: float = 0.05,
    min_pages: int = 3,
    dropped_col: str | None = None,
    keep_first: bool = False,
) -> DataFrame:
    """``docs`` without the lines that more than ``max_share`` of their site's different pages hold.

    The other lines, blank ones included, keep their order. ``dropped_col`` names a new column for
    the number of removed lines. Rows without a site are a site of their own. Null texts stay as they
    are; a page whose lines all go keeps an empty text. Two pages may share a line by chance, so three
    must hold it at least. Pages of a site with equal texts count as one. All other
    columns, whatever their names, stay.

    With ``keep_first`` each line stays on one of the site's pages, and on that page's copies. A text
    that many near copies share then stays whole on one of them, but for lines that others keep.
    """
    folder = run_folder(docs.sparkSession, "boilerplate_lines")
    found = materialize(boilerplate_lines(docs, site_col, text_col, max_share, min_pages), folder, "lines")
    rows = docs.select(F.struct("*").alias("page"), F.col(site_col).alias("site"))
    found = found.select(F.col("site").alias("of_site"), "lines", "firsts")
    rows = rows.join(found, F.col("site").eqNullSafe(F.col("of_site")), "left")
    lines = F.split(F.col("page")[text_col], "\n")
    page = F.xxhash64(F.col("page")[text_col])

    def stays(line: Column) -> Column:
        own = ~F.array_contains("lines", _line_key(line))
        return own | F.array_contains("firsts", _holding(page, _line_key(line))) if keep_first else own

    kept = F.filter(lines, stays)
    rows = rows.withColumn("kept", F.when(F.col("lines").isNotNull(), kept))
    text = F.when(F.col("kept").isNotNull(), F.array_join("kept", "\n")).otherwise(F.col("page")[text_col])
    columns = [(text if c == text_col else F.col("page")[c]).alias(c) for c in docs.columns]
    if dropped_col:
        columns.append(F.coalesce(F.size(lines) - F.size("kept"), F.lit(0)).cast("long").alias(dropped_col))
    return rows.select(*columns)

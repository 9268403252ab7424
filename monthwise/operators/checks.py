"""Data-quality checks. Each returns a DataFrame of findings; jobs fail when a finding exists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.functions.text import is_blank, label_key, strip
from monthwise.operators.ordering import bring_together


class CheckFailed(RuntimeError):
    """A data-quality check found rows that make the job's result unusable."""


def fail_when(df: DataFrame, condition: Column, message: str) -> DataFrame:
    """Pass rows through unchanged, failing the running job on the first row meeting
    ``condition``. Being a filter, it cannot be pruned away by the optimizer."""
    return df.filter(F.when(condition, F.raise_error(F.lit(message))).otherwise(F.lit(True)))


def require_empty(findings: DataFrame, message: str) -> None:
    """Run ``findings`` as an explicit action and raise when it has any row."""
    if findings.limit(1).count() > 0:
        raise CheckFailed(message)


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key value held by more than one row, with ``copies`` and ``surplus``.

    Values compare exactly and NULL equals NULL (grouping semantics), so three copies count
    as two duplicates.
    """
    return (
        bring_together(df.select(*keys), *keys).groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .withColumn("surplus", F.col("copies") - 1)
    )


def total_surplus(findings: DataFrame) -> int:
    return findings.agg(F.coalesce(F.sum("surplus"), F.lit(0))).first()[0]


def require_no_surplus(findings: DataFrame) -> None:
    """Raise, with the number of surplus rows, when ``duplicate_keys`` found any."""
    if surplus := total_surplus(findings):
        raise CheckFailed(f"{surplus} surplus rows repeat a series' date")


REQUIRED_EXTRACT_COLUMNS = ("year", "month", "naics_code", "kind_of_business", "sales")


def missing_columns(df: DataFrame, required: Sequence[str] = REQUIRED_EXTRACT_COLUMNS) -> list[str]:
    """Required column names absent from ``df``; reads the schema only."""
    present = set(df.columns)
    return sorted(c for c in required if c not in present)


def blank_labels(df: DataFrame, label: str = "kind_of_business") -> DataFrame:
    """Rows whose label is NULL, a missing-value token, or blank once stripped."""
    return df.filter(is_blank(F.col(label)))


def missing_series(groups: DataFrame, sales: DataFrame) -> DataFrame:
    """Requested labels with no non-NULL sales at all, labels compared ignoring case and
    accents. ``groups`` is the small selection table; adaptive execution broadcasts it
    once measured small."""
    
    wanted = groups.select("group_name", "kind_of_business")
    keys = wanted.select(label_key("kind_of_business").alias("k")).distinct()
    found = (
        sales.filter(F.col("sales").isNotNull())
        .select(label_key("kind_of_business").alias("k"))
        .join(keys, "k", "left_semi")
        .distinct()
    )
    return wanted.join(found, label_key(wanted["kind_of_business"]) == found["k"], "left_anti")


def constraint_violations(sales: DataFrame) -> DataFrame:
    """Rows breaking each rule of the published table, one row per rule (0 when none)."""
    def text_len(c: str) -> Column:
        return F.char_length(F.col(c))

    rules = [
        ("sales_date_not_null", F.col("sales_date").isNull()),
        ("year_range", F.col("year").isNull() | ~F.col("year").between(0, 65535)),
        ("month_range", F.col("month").isNull() | ~F.col("month").between(1, 12)),
        ("month_name_width", F.col("month_name").isNull() | (text_len("month_name") > 3)),
        ("naics_code_width", text_len("naics_code") > 30),
        (
            "label_width",
            F.col("kind_of_business").isNull()
            | (strip("kind_of_business") == "")
            | (text_len("kind_of_business") > 255),
        ),
        ("sales_range", F.abs(F.col("sales")) >= F.lit(10**16)),
    ]
    per_rule = sales.agg(
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules]
    )
    key_surplus = (
        sales.groupBy("sales_date", "naics_code", label_key("kind_of_business").alias("k"))
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("unique_key"))
    )
    per_rule_rows = per_rule.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(n).alias("rule"), F.col(n).cast("bigint").alias("violations")) for n, _ in rules]
            )
        ).alias("r")
    ).select("r.rule", "r.violations")
    return per_rule_rows.unionByName(
        key_surplus.select(F.lit("unique_key").alias("rule"), F.col("unique_key").alias("violations"))
    )

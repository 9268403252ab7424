"""How sales are distributed, from yearly summaries that are stored and combined.

A year's summary holds its number of figures, a sketch of their amounts and one of their labels. Sketches
combine without the figures they came from, so after a load only the changed years are read again. The
stored table only grows: a year's latest summary counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthwise.functions.text import label_key

LABEL, SALES = "kind_of_business", "sales"
#: Sizes of the sketches: amounts are placed within a quarter of a percent of all figures, labels
#: counted to about one percent.
AMOUNT_SKETCH, LABEL_SKETCH = 1600, 14
PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def summarize_years(sales: DataFrame) -> DataFrame:
    """Each year's number of ``figures`` and its sketches of ``amounts`` and ``labels``."""
    return sales.where(F.col(SALES).isNotNull()).groupBy("year").agg(
        F.count(F.lit(1)).alias("figures"),
        F.kll_sketch_agg_double(F.col(SALES).cast("double"), AMOUNT_SKETCH).alias("amounts"),
        F.hll_sketch_agg(label_key(LABEL), LABEL_SKETCH).alias("labels"),
    )


def store_summaries(sales: DataFrame, path: str, load: int, years: Sequence[int] | None = None) -> None:
    """Add the summaries of load number ``load`` to the table at ``path``: of all years, or of ``years``.

    A year given that has no figures any more gets an empty summary, which takes it out of the result.
    """
    if years is None:
        summaries = summarize_years(sales)
    else:
        listed = sales.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, years)).cast("array<int>")).alias("year"))
        summaries = listed.join(summarize_years(sales.where(F.col("year").isin(list(years)))), "year", "left").fillna(0, ["figures"])
    summaries.withColumn("load", F.lit(load).cast("long")).write.mode("append").parquet(path)


def stored_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The latest summary of every year that has figures."""
    latest = Window.partitionBy("year").orderBy(F.desc("load"))
    rows = spark.read.parquet(path).withColumn("_turn", F.row_number().over(latest))
    return rows.where((F.col("_turn") == 1) & (F.col("figures") > 0)).drop("_turn", "load")


def sales_distribution(summaries: DataFrame) -> DataFrame:
    """Percentiles of sales and the estimated number of businesses, by year and (NULL) for all years."""
    together = summaries.agg(
        F.lit(None).cast("int").alias("year"),
        F.sum("figures").alias("figures"),
        F.kll_merge_agg_double("amounts", AMOUNT_SKETCH).alias("amounts"),
        F.hll_union_agg("labels").alias("labels"),
    )
    return summaries.union(together.where("figures > 0")).select(
        "year",
        "figures",
        *[F.kll_sketch_get_quantile_double("amounts", F.lit(share)).alias(name) for name, share in PERCENTILES.items()],
        F.hll_sketch_estimate("labels").cast("double").alias("businesses"),
    )

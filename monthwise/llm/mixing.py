"""Mixing sources to target weights, with no source repeated beyond a limit."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.llm.tables import materialize, word_count
from monthwise.sources.tables import run_folder


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``) with each one's ``target`` size.

    The targets add up to ``total`` and are in proportion to the weights, but none exceeds
    ``max_epochs`` times its source's size: what a limited source can't take goes to the others by
    weight, until none is above. If all are limited, the targets add up to less.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        above = limit < F.col("weight") * F.lit(level)
        taken, weight = sources.agg(
            F.coalesce(F.sum(F.when(above, limit)), F.lit(0.0)), F.sum(F.when(~above, F.col("weight").cast("double")))
        ).first()
        rest = (total - taken) / weight if weight else math.inf
        if rest <= level or rest == math.inf:
            level = max(level, rest)
            break
        level = rest
    share = limit if level == math.inf else F.least(limit, F.col("weight") * F.lit(level))
    return sources.withColumn("target", F.when(F.col("weight") > 0, share).otherwise(0.0).cast("double"))


#: Steps of the sampling order in which a source's sizes are added up before single rows are.
STEPS_BITS = 10


def sampling_plan(rows: DataFrame, targets: DataFrame, folder: str) -> DataFrame:
    """``targets`` with ``whole`` (epochs that every row gets) and ``cut`` (see ``repetitions``).

    ``rows`` has ``source``, ``size`` and ``place``, a row's random place in its source's order. The
    rows up to ``cut`` get one more repetition; their sizes add up to what whole epochs leave of the
    target, to within half a row. Only the rows of one of 1024 steps are sorted.
    """
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("whole", F.floor(epochs)).withColumn(
        "more", F.col("target") - F.col("whole") * F.col("source_size")
    )
    step = F.shiftright("place", 63 - STEPS_BITS)
    order = Window.partitionBy("source").orderBy("step")
    steps = (
        rows.groupBy("source", step.alias("step"))
        .agg(F.sum("size").alias("size"))
        .withColumn("before", F.sum("size").over(order) - F.col("size"))
    )
    same = F.col("s.source").eqNullSafe(F.col("t.source"))
    last = (
        steps.alias("s")
        .join(targets.alias("t"), same)
        .where("before <= more")
        .groupBy(F.col("t.source").alias("source"))
        .agg(F.max(F.struct("step", "before", "more")).alias("last"))
    )
    last = materialize(last.select("source", "last.*"), folder, "last_steps")
    inside = Window.partitionBy("s.source").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        rows.withColumn("step", step)
        .alias("s")
        .join(last.alias("t"), same & (F.col("s.step") == F.col("t.step")))
        .withColumn("so_far", F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .groupBy(F.col("s.source").alias("source"), F.col("t.step").alias("step"))
        .agg(F.max(F.when(F.col("so_far") + F.col("size") / 2 <= F.col("more"), F.col("place"))).alias("place"))
        # without a row of the last step, all of the steps before it
        .withColumn("cut", F.coalesce("place", F.shiftleft("step", 63 - STEPS_BITS) - 1))
    )
    plan = targets.alias("s").join(cuts.alias("t"), same, "left")
    # without anything left to take, rows of size 0 aren't taken once more either
    cut = F.when(F.col("more") > 0, F.coalesce("cut", F.lit(-1))).otherwise(-1)
    return materialize(plan.select("s.*", cut.alias("cut")), folder, "sampling_plan")


def _place(id_col: Column, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(id_col, F.lit(seed)), 1)


def source_weights(sources: DataFrame, pattern: list[float]) -> DataFrame:
    """``sources`` with ``weight``: the values of ``pattern`` in turn, by the order of ``source``, null last.

    The order is counted over sorted ranges, so the number of sources may be large.
    """
    from monthwise.operators.ordering import global_row_number

    numbered = global_row_number(sources, [F.col("source").asc_nulls_last()], "place")
    weights = F.array(*[F.lit(float(w)) for w in pattern])
    turn = F.pmod(F.col("place") - 1, F.lit(len(pattern))).cast("int")
    return numbered.withColumn("weight", F.get(weights, turn)).drop("place")


def mix_sources(
    docs: DataFrame,
    weight_pattern: list[float],
    total_share: float = 1.0,
    max_epochs: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 7,
) -> DataFrame:
    """``docs`` as struct ``doc``, with ``size``, ``source_size``, ``target`` and ``repeats``.

    Sizes are numbers of words. The mix has ``total_share`` times the words of all rows, dealt to the
    sources by weight (``water_fill``). Every row of a source is taken as often as the target holds
    the source whole, and a seeded choice of rows once more for the rest. The same rows and seed give
    the same mix. Rows of a null source are a source of their own. Null texts have size 0; they and
    repeated rows are treated like others. No other column matters.
    """
    folder = run_folder(docs.sparkSession, "mix_sources")
    place = _place(F.col(id_col), seed)
    rows = materialize(
        docs.select(F.col(source_col).alias("source"), word_count(text_col).alias("size"), place.alias("place")), folder, "sizes"
    )
    sources = materialize(rows.groupBy("source").agg(F.sum("size").alias("source_size")), folder, "sources")
    weighted = materialize(source_weights(sources, weight_pattern), folder, "weights")
    total = total_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    plan = sampling_plan(rows, water_fill(weighted, total, max_epochs), folder)
    mixed = docs.select(
        F.struct("*").alias("doc"), F.col(source_col).alias("source"), word_count(text_col).alias("size"), place.alias("place")
    )
    return (
        mixed.alias("m")
        .join(plan.alias("p"), F.col("m.source").eqNullSafe(F.col("p.source")))
        .select(
            "doc", "size", "source_size", "target",
            (F.col("whole") + (F.col("place") <= F.col("cut")).cast("long")).alias("repeats"),
        )
    )


def take_mix(mixed: DataFrame) -> DataFrame:
    """The rows of the mix, with their own columns: each as often as ``repeats`` says."""
    return mixed.where("repeats > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("repeats")))).select("doc.*")

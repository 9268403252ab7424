"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.tables import materialize


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("node").alias("_at")).agg(F.min("root").alias("_min"))


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root`` (the smallest linked node) of every node in ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: each node hands its larger neighbours to its
    smallest one, then each node joins its smaller neighbours to the smallest. Paths shorten
    by about half each time, so the number of passes grows with the logarithm of the longest
    chain. Each step is a minimum by key and a join; no node's neighbours are gathered. Nodes
    without a link to another node aren't in the result.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        folder,
        "links-0",
    )
    state, turn = None, 0
    while True:
        now = edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))
        ).first()
        if now == state or not now[0]:
            return edges
        state, turn = now, turn + 1
        both = edges.union(edges.select("root", "node"))
        least = materialize(_smallest(both), folder, f"least-{turn}-large")
        large = edges.join(least, F.col("root") == F.col("_at")).select(
            "node", F.least("_at", "_min").alias("root")
        )
        large = materialize(large.distinct(), folder, f"links-{turn}-large")
        least = materialize(_smallest(large), folder, f"least-{turn}-small")
        small = large.join(least, F.col("node") == F.col("_at")).select(
            F.explode(F.array("node", "root")).alias("node"), F.col("_min").alias("root")
        )
        edges = materialize(small.where("node <> root").distinct(), folder, f"links-{turn}")

"""Allow and block rules for web addresses, by host and path prefix.

A host read backwards, ``moc.elpmaxe.``, starts with the backward host of every domain above it,
so a rule covers one interval of such keys, and intervals either nest or are apart. Rules and
addresses are sorted together by key. A rule's start makes it the active one, its end hands over
to the rule around it, and each address takes the rule that was active last before it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.llm.tables import materialize
from monthwise.sources.tables import run_folder


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host to the next ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _host_key(host: Column) -> Column:
    return F.concat(F.reverse(host), F.lit("."))


def _events(rules: DataFrame) -> DataFrame:
    """For each rule path, the keys at which the active rule changes, and the rule from there on."""
    rules = (
        rules.where("host <> ''")
        .select("host", F.coalesce("path", F.lit("")).alias("prefix"), "verdict")
        .groupBy("host", "prefix")
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("key", _host_key(F.col("host")))
        .withColumn("rule", F.struct(F.concat("host", "prefix").alias("text"), "verdict", F.length("host").alias("host_length")))
    )
    labels = F.split(F.regexp_replace("key", r"\.$", ""), r"\.")
    above = rules.select(
        "prefix",
        F.col("key").alias("child"),
        F.explode(
            F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))
        ).alias("key"),
    ).where("key <> child")
    around = (
        above.join(rules.select("prefix", "key", "rule"), ["prefix", "key"])
        .groupBy("prefix", F.col("child").alias("key"))
        .agg(F.max_by("rule", F.length("key")).alias("outer"))
    )
    start = rules.select("prefix", "key", F.struct("rule").alias("now"))
    end = rules.join(around, ["prefix", "key"], "left").select(
        "prefix", F.regexp_replace("key", r"\.$", "/").alias("key"), F.struct(F.col("outer").alias("rule")).alias("now")
    )
    return start.union(end)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """Every row's id, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains if the
    address' path starts with the rule's. Of several the longest decides (host and path together,
    then the host), and of equal ones the greatest verdict, so ``block`` before ``allow``. Without a
    rule the verdict is ``default``. A null address, or one without ``://``, has an empty host
    and path. Rules without a host fit nothing. Repeated rows stay; other columns are ignored.

    Equal addresses are judged once. The sorted rules and addresses are cut into ranges, one to a
    sweep, and each sweep starts with the rule that was active at the end of the ranges before it. So no
    host's addresses must fit one task, and no rule is read twice.
    """
    folder = run_folder(pages.sparkSession, "url_rules")
    rows = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    events = materialize(_events(rules), folder, "events")
    lengths = [r[0] for r in events.select(F.length("prefix")).distinct().collect()]  # at most a path's length

    prefixes = F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length("path")) if lengths else F.array().cast("array<int>")
    asked = rows.select("host", "path").distinct().select(
        F.explode(F.transform(prefixes, lambda n: F.substring("path", F.lit(1), n))).alias("prefix"),
        _host_key(F.col("host")).alias("key"),
        F.lit(None).cast(events.schema["now"].dataType).alias("now"),
        F.xxhash64("host", "path").alias("spread"),  # lets a range end between addresses of one host
        "host",
        "path",
    )
    asked = asked.join(events.select("prefix").distinct(), "prefix", "left_semi")
    order = [F.col("prefix"), F.col("key"), F.col("spread").asc_nulls_first()]
    points = asked.unionByName(events, allowMissingColumns=True).repartitionByRange(*order)
    points = materialize(points.withColumn("range", F.spark_partition_id()), folder, "points")

    change = F.when(F.col("now").isNotNull(), F.struct("prefix", "key", "now"))
    ends = points.groupBy("range").agg(F.max(change).alias("change"))  # a row for each range
    before = ends.select("range", F.max("change").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    sweep = Window.partitionBy("range").orderBy(*order)
    fitting = (
        points.join(F.broadcast(before), "range")
        .withColumn("last", F.coalesce(F.last(change, ignorenulls=True).over(sweep), "before"))
        .withColumn("active", F.when(F.col("last.prefix") == F.col("prefix"), F.col("last.now.rule")))
        .where(F.col("host").isNotNull() & F.col("active").isNotNull())
    )
    longest = fitting.groupBy("host", "path").agg(
        F.max(F.struct(F.length("active.text").alias("n"), F.col("active.host_length").alias("h"), F.col("active").alias("rule"))).alias("best")
    )
    longest = materialize(
        longest.select("host", "path", F.col("best.rule.text").alias("rule"), F.col("best.rule.verdict").alias("verdict")), folder, "judged"
    )
    return rows.join(longest, ["host", "path"], "left").select(
        id_col, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )

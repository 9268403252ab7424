"""The latest figure per natural key in Spark's own keyed state, and years that have settled.

Two streams follow each other. The first checks delivered file versions as a load does, and writes
the newest accepted figure of each key in the batch, a row for each series. The second keeps, for each series,
the figures with the latest ``file_time`` (ties to the higher ``line_no``) in the state store.
A delivery so costs the state of the series that it names; no table is rewritten, and
the latest figures are read from the state itself.

A year of a series has settled once no figure of it changed for some days of delivery time. Then
a timer reports the year's total. A later revision reports it again, some days after.

Both steps may repeat after a restart: a figure that arrives twice doesn't change the state.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from decimal import Decimal

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from monthwise.functions.calendar import month_abbreviation
from monthwise.operators import extract as X
from monthwise.sources.tables import literal_rows
from monthwise.streaming.batch_log import BatchLog
from monthwise.streaming.extract_latest import EXTRACT_SCHEMA, KEY, LATEST_SCHEMA, QUARANTINE_SCHEMA, RESULT_COLUMNS

#: A series' figures by month, a list for each field. Months are numbered year * 12 + month - 1, sales are in
#: hundredths, and ``delivered`` is a file's time in microseconds.
FIGURES = "months array<int>, hundredths array<bigint>, source_files array<string>, delivered array<bigint>, line_nos array<bigint>"
FIELDS = [field.split()[0] for field in FIGURES.split(", ")]
#: ``figures`` is JSON of ``FIGURES``: Python reads and writes a whole series' figures at once, where Spark would
#: hand over every value by itself. ``seen_until`` is the latest file time up to a batch: it never falls, so Spark
#: doesn't take a late file for late events.
ACCEPTED_SCHEMA = "naics_code string, kind_of_business string, figures string, seen_until timestamp"
SERIES = ["naics_code", "kind_of_business"]
SERIES_YEAR = [*SERIES, "year"]
#: A series' latest figures as in ``ACCEPTED_SCHEMA``, and for each of its years when it counts as settled.
STATE_SCHEMA = "figures string, years array<int>, due array<bigint>"
SETTLED_SCHEMA = "naics_code string, kind_of_business string, year int, months int, sales decimal(28,2), settled_ms bigint"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _figures(text: str) -> Iterator[tuple]:
    """The figures of ``FIGURES`` as JSON, one by one."""
    return zip(*json.loads(text).values())


class SeriesFigures(StatefulProcessor):
    """State of one series: its latest figures, and when each of its years counts as settled.

    Every access to the state costs a call from Python to Spark, so a series' years share one entry, and
    years that settle at the same time share a timer. The calendar bounds the entry.
    """

    def __init__(self, settle_days: int) -> None:
        self.settle_ms = settle_days * 86_400_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("latest", STATE_SCHEMA)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        held = self.state.get()
        figures = {figure[0]: figure for figure in _figures(held[0])} if held else {}
        due = dict(zip(*held[1:])) if held else {}
        changed: dict[int, int] = {}
        for row in rows:
            for figure in _figures(row.figures):
                number = figure[0]
                old = figures.get(number)
                if old is None or figure[3:] > old[3:]:
                    figures[number] = figure
                    if old is None or old[1] != figure[1]:
                        changed[number // 12] = max(row.seen_ms, changed.get(number // 12, row.seen_ms))
        before = set(due.values())
        due |= {year: seen_ms + self.settle_ms for year, seen_ms in changed.items()}
        after = set(due.values())
        for time in before - after:
            self.handle.deleteTimer(time)
        for time in after - before:
            self.handle.registerTimer(time)
        self.state.update((json.dumps(dict(zip(FIELDS, zip(*figures.values())))), list(due), list(due.values())))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        figures, years, due = self.state.get()
        expired = expiredTimerInfo.getExpiryTimeInMs()
        sales: dict[int, list[int]] = {year: [] for year, time in zip(years, due) if time == expired}
        for number, hundredths, *_ in _figures(figures):
            if hundredths is not None and number // 12 in sales:
                sales[number // 12].append(hundredths)
        code, label = key
        for year, known in sales.items():
            total = Decimal(sum(known)).scaleb(-2) if known else None
            yield Row(naics_code=code, kind_of_business=label, year=year, months=len(known), sales=total, settled_ms=expired)

    def close(self) -> None:
        pass


def accept_batch(log: BatchLog, batch: DataFrame, batch_id: int) -> None:
    """Write the newest figure per key of a batch's accepted file versions, by series, and the rejected versions."""
    typed = X.typed_lines(batch).persist()
    try:
        attempt = log.new_attempt()
        audit = log.write_audit(X.batch_audit(typed), batch_id, attempt)
        before = log.read_last("clock", "seen_until timestamp", before=batch_id)
        log.write(before.union(typed.select("file_time")).agg(F.max("seen_until").alias("seen_until")), "clock", batch_id, attempt)
        clock = log.spark.read.parquet(log.folder("clock", batch_id, attempt))
        newest = X.latest_per_key(X.accepted_lines(typed, audit).select(*X.LINE, *KEY, "year", "month", "sales"), KEY, SERIES)
        number, hundredths = F.expr("year * 12 + month - 1"), F.expr("cast(sales * 100 as bigint)")
        values = number, hundredths, F.col("source_file"), F.unix_micros("file_time"), F.col("line_no")
        figure = F.struct(*[value.alias(name) for value, name in zip(values, FIELDS)])
        lists = newest.groupBy(*SERIES).agg(F.collect_list(figure).alias("f"))
        figures = F.to_json(F.struct(*[F.col(f"f.{name}").alias(name) for name in FIELDS])).alias("figures")
        log.write(lists.select(*SERIES, figures).join(F.broadcast(clock)), "accepted", batch_id, attempt)  # one row
        log.commit(batch_id, attempt)
    finally:
        typed.unpersist()


@contextmanager
def _state_in_rocksdb(spark: SparkSession):
    """Keyed state needs this store; the session's own choice is back in place afterwards."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE) if before is None else spark.conf.set(STATE_STORE, before)


def run(spark: SparkSession, landing: str, root: str, settle_days: int = 28, files_per_batch: int | None = None) -> None:
    """Process every file now in ``landing`` (Parquet files of extract lines) and stop.

    ``root`` holds the checkpoints and outputs; running again picks up only what arrived since.
    ``settle_days``, at least 1, counts from the latest delivery seen when a figure changed; monthly
    releases so get one round in which to revise it."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    log = BatchLog(spark, root)
    reader = spark.readStream.schema(EXTRACT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    checked = reader.parquet(landing).writeStream.foreachBatch(lambda df, batch_id: accept_batch(log, df, batch_id))
    checked.option("checkpointLocation", f"{root}/_checked").trigger(availableNow=True).start().awaitTermination()
    if not log.committed():
        return
    figures = spark.readStream.schema(ACCEPTED_SCHEMA).parquet(f"{root}/accepted/*/*").withWatermark("seen_until", "1 second")
    figures = figures.select(*SERIES, "figures", F.unix_millis("seen_until").alias("seen_ms"), "seen_until")
    settled = figures.groupBy(*SERIES).transformWithState(SeriesFigures(settle_days), SETTLED_SCHEMA, "append", "eventTime")
    with _state_in_rocksdb(spark):
        kept = settled.writeStream.format("parquet").option("checkpointLocation", f"{root}/_state").trigger(availableNow=True)
        kept.start(f"{root}/settled").awaitTermination()


def latest(spark: SparkSession, root: str) -> DataFrame:
    """The latest figure of every natural key, read from the state store."""
    if BatchLog(spark, root).committed():
        state = spark.read.format("statestore").option("stateVarName", "latest").load(f"{root}/_state")
        state = state.select("key.*", F.from_json("value.figures", FIGURES).alias("held"))
        fields = F.arrays_zip("held.months", "held.hundredths", "held.source_files")
        figures = state.select(*SERIES, F.inline(fields).alias("number", "hundredths", "source_file"))
        year, month = F.expr("number div 12").cast("int"), F.expr("number % 12 + 1")
        sales = F.expr("cast(hundredths / 100bd as decimal(18,2))")
        figures = figures.withColumns({"year": year, "month": month, "sales": sales})
    else:
        figures = literal_rows(spark, LATEST_SCHEMA, [])
    date, name = F.make_date("year", "month", F.lit(1)), month_abbreviation("month")
    return figures.withColumns({"sales_date": date, "month_name": name}).select(*RESULT_COLUMNS)


def settled_years(spark: SparkSession, root: str) -> DataFrame:
    """The last report of every year of a series that has settled: months with a figure, their total, and when."""
    if BatchLog(spark, root).committed():
        reports = spark.read.schema(SETTLED_SCHEMA).parquet(f"{root}/settled")
    else:
        reports = literal_rows(spark, SETTLED_SCHEMA, [])
    last = reports.groupBy(*SERIES_YEAR).agg(F.max_by(F.struct("months", "sales", "settled_ms"), "settled_ms").alias("last"))
    return last.select(*SERIES_YEAR, "last.months", "last.sales", F.timestamp_millis("last.settled_ms").alias("settled_at"))


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected file version with its reason."""
    return BatchLog(spark, root).read_all("quarantine", QUARANTINE_SCHEMA)

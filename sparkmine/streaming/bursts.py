"""Bursts: many events of one kind, each soon after the one before.

The stream keeps the events of each key and six hours of the clock as state, and reports the runs of that time whenever one arrives. A
late event only reopens its own six hours. Copies of an event are recognised in the state, so nothing else has to remember
what was delivered. Runs that go on into the next six hours are joined when the result is read.

State holds a few values for each event and lasts as long as the checkpoint, because an event may come however late.
Sessions with long streams should keep it on disk: set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB store.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sparkmine.session import path_exists
from sparkmine.streaming.feed import run_available

#: Microseconds of events that are kept together.
SPAN = 6 * 3_600_000_000

_STATE = "ids array<string>, times array<bigint>, users array<string>, scores array<bigint>"
_RUNS = "key string, span bigint, first bigint, last bigint, events bigint, score_sum bigint, users array<string>"


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def to_micros(time: Column | str) -> Column:
    """Microseconds since 1970 of a timestamp without time zone."""
    return F.timestamp_diff("MICROSECOND", _epoch(), F.col(time) if isinstance(time, str) else time)


def runs_of(events: list[tuple[int, str | None, int]], gap: int) -> Iterator[list[tuple[int, str | None, int]]]:
    """Cut ``(time, user, score)`` events into runs in which each comes at most ``gap`` after the one before."""
    run: list = []
    for event in sorted(events, key=lambda e: e[0]):
        if run and event[0] - run[-1][0] > gap:
            yield run
            run = []
        run.append(event)
    if run:
        yield run


def follow_runs(events: DataFrame, run: str, gap: int) -> None:
    """Follow a stream of ``(id, key, time, user, score)`` until everything available is processed.

    ``time`` is in microseconds. Events with the same ``id`` are copies of one. Each micro-batch writes the runs of the times it
    touched under ``run/runs``; calling this again with the same ``run`` goes on with the stored state.
    """

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = {}
        if state.exists:
            ids, times, users, scores = state.get
            known = dict(zip(ids, zip(times, users, scores)))
        before = len(known)
        for rows in batches:
            for name, time, user, score in zip(rows["id"], rows["time"].tolist(), rows["user"], rows["score"].tolist()):
                known[name] = (time, user if isinstance(user, str) else None, score)
        if len(known) == before:  # copies only
            return
        state.update((list(known), *(list(values) for values in zip(*known.values()))))
        found = [
            (*key, r[0][0], r[-1][0], len(r), sum(e[2] for e in r), sorted({e[1] for e in r} - {None}))
            for r in runs_of(list(known.values()), gap)
        ]
        yield pd.DataFrame(found, columns=[field.split()[0] for field in _RUNS.split(", ")])

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{run}/runs/batch={batch_id}")

    spans = events.withColumn("span", F.floor(F.col("time") / SPAN)).groupBy("key", "span")
    found = spans.applyInPandasWithState(update, _RUNS, _STATE, "update", GroupStateTimeout.NoTimeout)
    run_available(found.writeStream.outputMode("update").option("checkpointLocation", f"{run}/checkpoint/runs").foreachBatch(keep))


def read_bursts(spark: SparkSession, run: str, gap: int, least: int) -> DataFrame:
    """``key, burst_start, burst_end, events, users, mean_score`` of the runs with at least ``least`` events."""
    found = spark.createDataFrame([], f"{_RUNS}, batch int")
    if path_exists(spark, f"{run}/runs"):
        found = spark.read.schema(found.schema).parquet(f"{run}/runs")
    newest = F.max("batch").over(Window.partitionBy("key", "span"))
    runs = found.withColumn("newest", newest).where("batch = newest").drop("batch", "newest")
    # Only the first and the last run of a span can go on in another; all others are whole already.
    at_edge = (F.col("first") - F.col("span") * SPAN <= gap) | ((F.col("span") + 1) * SPAN - F.col("last") <= gap)
    in_time = Window.partitionBy("key").orderBy("first")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_time) > gap, F.lit(True))
    joined = (
        runs.where(at_edge)
        .withColumn("starts", starts)
        .withColumn("number", F.count_if("starts").over(in_time))
        .groupBy("key", "number")
        .agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"),
            F.sum("score_sum").alias("score_sum"), F.array_distinct(F.flatten(F.collect_list("users"))).alias("users"),
        )
    )
    bursts = runs.where(~at_edge).drop("span").unionByName(joined.drop("number")).where(F.col("events") >= least)
    return bursts.select(
        "key",
        F.timestamp_add("MICROSECOND", F.col("first"), _epoch()).alias("burst_start"),
        F.timestamp_add("MICROSECOND", F.col("last"), _epoch()).alias("burst_end"),
        "events", F.size("users").cast("bigint").alias("users"), (F.col("score_sum") / F.col("events")).alias("mean_score"),
    )

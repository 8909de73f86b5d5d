"""Bursts of bad reviews, followed on a stream."""

from __future__ import annotations

import datetime as dt
import json
import random

from compare import assert_matches, duck, rows_of, same_rows

from sparkmine.plans import ratings_topic as T
from sparkmine.plans import ratings_topic_sql as S
from sparkmine.sources.tables import FEED_MESSAGES
from sparkmine.streaming import bursts


def plain_bursts(rows: list[tuple], gap: dt.timedelta, least: int) -> set:
    """Bursts of ``(title, time, user, score)`` rows, from all of them at once."""
    found = set()
    for title in {r[0] for r in rows}:
        run: list = []
        for row in [*sorted((r for r in rows if r[0] == title), key=lambda r: r[1]), None]:
            if run and (row is None or row[1] - run[-1][1] > gap):
                if len(run) >= least:
                    users = len({r[2] for r in run} - {None})
                    found.add((title, run[0][1], run[-1][1], len(run), users, round(sum(r[3] for r in run) / len(run), 9)))
                run = []
            run.append(row)
    return found


def record(number: int, row: tuple) -> tuple:
    title, time, user, score = row
    line = f'{number},"{title}",PC,{score},,{user or ""}\n'
    return number // 3, "t", number % 3, time, json.dumps(line)


def test_late_reviews_join_runs_across_restarts(spark, scratch):
    """Made-up reviews over three hours, delivered in three parts in random order, with copies."""
    rng, start = random.Random(4), dt.datetime(2024, 5, 1, 22, 30)
    rows = []
    for title in ("a", "b, c", "é"):
        time = start
        for _ in range(300):
            time += dt.timedelta(seconds=rng.choice((0, 15, 60, 120, 121, 200)))
            rows.append((title, time, rng.choice((None, "u", "v", "w", "x")), rng.choice((0, 1, 4))))
    records = [record(i, row) for i, row in enumerate(rows)]
    rng.shuffle(records)
    order = [dict.fromkeys(records[i::3]) for i in range(3)]
    run, source = f"{scratch}/run", f"{scratch}/topic"
    for part, chosen in enumerate(order):
        delivered = [*chosen, *records[:50]] if part else list(chosen)
        spark.createDataFrame(delivered, FEED_MESSAGES).coalesce(1).write.mode("append").parquet(source)
        bursts.follow_runs(T.bad_reviews(T.feed.records_stream(spark, source)), run, T.BURST_GAP)
    got = {(*r[:5], round(r[5], 9)) for r in rows_of(bursts.read_bursts(spark, run, T.BURST_GAP, 10))}
    expected = plain_bursts(rows, dt.timedelta(minutes=2), 10)
    assert got == expected and any(b[1].hour != b[2].hour for b in expected)


def test_job_matches_sql_and_resumes(spark, sf001, scratch):
    run_id = scratch.rsplit("/", 1)[-1]
    for _ in range(2):
        assert_matches(T.title_bad_review_bursts(spark, sf001, run_id), sf001, S.TITLE_BAD_REVIEW_BURSTS)


def test_odd_rows_match_sql(spark, odd):
    ok, why = same_rows(rows_of(T.title_bad_review_bursts(spark, odd)), duck(odd, S.TITLE_BAD_REVIEW_BURSTS))
    assert ok, why

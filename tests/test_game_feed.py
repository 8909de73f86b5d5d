"""Review feed: decoding, quarantine, segments and progress against SQL; restarts and replays of the
stream; the per-segment models by their laws."""

from __future__ import annotations

import json
import os
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from compare import assert_matches, duck, rows_of, same_rows
from pyspark.sql import functions as F

from sparkmine.operators import recommend as R
from sparkmine.operators import segments as SG
from sparkmine.plans import game_feed as G
from sparkmine.plans import game_feed_sql as S
from sparkmine.sources.tables import FEED_MESSAGES
from sparkmine.streaming import feed

CASES = [
    (G.game_scores_clean, S.GAME_SCORES_CLEAN),
    (G.feed_decode, S.FEED_DECODE),
    (G.feed_quarantine, S.FEED_QUARANTINE),
    (G.feed_segments, S.FEED_SEGMENTS),
    (G.feed_segment_progress, S.FEED_SEGMENT_PROGRESS),
    (G.segment_ratings, S.SEGMENT_RATINGS),
    (G.approx_segment_audience, S.APPROX_SEGMENT_AUDIENCE),
    (G.title_hourly_scores, S.TITLE_HOURLY_SCORES),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


def test_publish_round_trip(spark, sf001, scratch):
    records = G.feed_publish(spark, sf001, out=f"{scratch}/topic")
    decoded = records.select("row_no", feed.decoded_line("value").alias("line"))
    parsed = decoded.select("row_no", "line", F.from_csv("line", feed.REVIEW_SCHEMA, feed.CSV_OPTIONS).alias("f"))
    got = {r["row_no"]: tuple(r["f"]) for r in parsed.collect()}
    source = duck(sf001, "SELECT row_no, title, platform, userscore, comment, username FROM game_comments")
    assert len(got) == len(source)
    for row in source:
        expected = tuple(None if v in (None, "") else str(v) for v in row)
        assert got[row[0]] == expected
    # Every value is one JSON string whose text ends with exactly one newline.
    for r in records.limit(200).collect():
        text = json.loads(r["value"])
        assert text.endswith("\n") and not text.endswith("\n\n")
    lines = [line for f in sorted(Path(f"{scratch}/topic").glob("part-*")) for line in f.read_text().splitlines()]
    assert [json.loads(v).split(",", 1)[0] for v in lines[:50]] == [str(r[0]) for r in sorted(source)[:50]]


def test_decode_edge_cases(spark):
    # Record values made up for the test: quoting, a header, blank, truncated and non-string JSON.
    values = [
        json.dumps('1,"Crème, the ""Game""",PC,9,"said ""hi""\nok",ann\n'),
        json.dumps("row,title,platform,score,comment,user\n"),
        json.dumps("\n"),
        '"1,T,PC,9,c,u',
        "123",
        json.dumps("2,T,PC,,,\n"),
        json.dumps("3,T,PC,9,c\n"),
        json.dumps("4,T,PC,9,c,u\nrest\n"),
        json.dumps('5,T,PC,9,"c\r\n",u\r\n6,T,PC,9,c,u\n'),
    ]
    df = spark.createDataFrame([(i, "t", 0, v) for i, v in enumerate(values)],
                               "record_offset bigint, topic string, topic_partition int, value string")
    decoded = feed.decode_records(df)
    reasons = {r["record_offset"]: r["reason"] for r in decoded.collect()}
    assert reasons == {0: None, 1: "bad_row_no", 2: "empty", 3: "not_json", 4: "not_json", 5: None, 6: "field_count", 7: "field_count", 8: "field_count"}
    valid = {r["record_offset"]: r for r in feed.valid_reviews(decoded).collect()}
    assert valid[0]["title"] == 'Crème, the "Game"' and valid[0]["comment"] == 'said "hi"\nok'
    assert valid[5]["userscore"] is None and valid[5]["username"] is None


def _slices(sf001: str, folder: Path, cuts: list[int]) -> list[Path]:
    """Split the stored records into files by offset range, each file its own micro-batch."""
    table = pq.read_table(os.path.join(sf001, "feed_messages.parquet")).sort_by("record_offset")
    offsets = table.column("record_offset").to_pylist()
    files, start = [], 0
    for i, cut in enumerate(cuts + [len(offsets)]):
        end = next((k for k, o in enumerate(offsets) if o >= cut), len(offsets)) if cut < len(offsets) else len(offsets)
        path = folder / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(start, end - start), path)
        files.append(path)
        start = end
    return files


def test_restart_neither_loses_nor_repeats(spark, sf001, scratch):
    staging, live = Path(scratch) / "staging", Path(scratch) / "live"
    staging.mkdir()
    live.mkdir()
    files = _slices(sf001, staging, [700, 1500])
    run = f"{scratch}/run"
    size = 1000

    files[0].rename(live / files[0].name)
    G.consume(feed.records_stream(spark, str(live), max_files_per_trigger=1), run, size)
    first = G.read_segment_lines(spark, run).groupBy("segment").count().collect()
    assert sum(r["count"] for r in first) > 0

    for f in files[1:]:
        f.rename(live / f.name)
    G.consume(feed.records_stream(spark, str(live), max_files_per_trigger=1), run, size)
    got = rows_of(G.read_segment_lines(spark, run))
    expected = duck(sf001, S.FEED_SEGMENTS.replace(f"// {S.SEGMENT_SIZE}", f"// {size}"))
    ok, why = same_rows(got, expected)
    assert ok, why


def test_replayed_batch_overwrites_its_own_output(spark, sf001, scratch):
    live = Path(scratch) / "live"
    live.mkdir()
    _slices(sf001, live, [900, 1800])
    run = f"{scratch}/run"
    G.consume(feed.records_stream(spark, str(live), max_files_per_trigger=1), run, 1000)
    # Forget that the last micro-batch was committed, so the restart runs it again.
    commits = sorted((Path(run) / "checkpoint/consume/commits").glob("[0-9]*"), key=lambda p: int(p.name))
    commits[-1].unlink()
    crc = commits[-1].parent / f".{commits[-1].name}.crc"
    if crc.exists():
        crc.unlink()
    G.consume(feed.records_stream(spark, str(live), max_files_per_trigger=1), run, 1000)
    got = rows_of(G.read_reviews(spark, run))
    ok, why = same_rows(got, duck(sf001, S.FEED_DECODE))
    assert ok, why


def test_progress_counts_survive_restart(spark, sf001, scratch):
    staging, live = Path(scratch) / "staging", Path(scratch) / "live"
    staging.mkdir()
    live.mkdir()
    files = _slices(sf001, staging, [1200])
    run = f"{scratch}/run"
    files[0].rename(live / files[0].name)
    G.consume(feed.records_stream(spark, str(live)), run, 1000)
    early = {r["segment"]: r["records"] for r in G.read_progress(spark, run, 1000).collect()}
    files[1].rename(live / files[1].name)
    G.consume(feed.records_stream(spark, str(live)), run, 1000)
    got = rows_of(G.read_progress(spark, run, 1000))
    expected = duck(sf001, S.FEED_SEGMENT_PROGRESS.replace(str(S.SEGMENT_SIZE), "1000"))
    ok, why = same_rows(got, expected)
    assert ok, why
    assert early[0] < 1000 or early.get(1, 0) < dict((r[0], r[1]) for r in got)[1]


def test_copies_across_micro_batches_count_once(spark, sf001, scratch):
    live = Path(scratch) / "live"
    live.mkdir()
    table = pq.read_table(os.path.join(sf001, "feed_messages.parquet")).sort_by("record_offset")
    # The same records delivered again in a later file: the copies must not add rows.
    pq.write_table(table.slice(0, 600), live / "part-000.parquet")
    pq.write_table(table.slice(300, 600), live / "part-001.parquet")
    pq.write_table(table.slice(600, table.num_rows - 600), live / "part-002.parquet")
    run = f"{scratch}/run"
    G.consume(feed.records_stream(spark, str(live), max_files_per_trigger=1), run, 1000, {"hours": G.hourly_scores})
    ok, why = same_rows(rows_of(G.read_reviews(spark, run)), duck(sf001, S.FEED_DECODE))
    assert ok, why
    ok, why = same_rows(rows_of(G.read_hourly_scores(spark, run)), duck(sf001, S.TITLE_HOURLY_SCORES))
    assert ok, why
    ok, why = same_rows(
        rows_of(G.read_progress(spark, run, 1000)),
        duck(sf001, S.FEED_SEGMENT_PROGRESS.replace(str(S.SEGMENT_SIZE), "1000")),
    )
    assert ok, why


def test_new_run_keeps_records_once_and_later_runs_drop_copies(spark, scratch, monkeypatch):
    # Records made up for the test: copies within and between deliveries, a missing value and an empty one.
    first = [(0, '"1,Go,PC,9,c,ann"'), (0, '"1,Go,PC,9,c,ann"'), (1, None), (2, ""), (3, '"2,Go,PC,,,"')]
    second = [(1, None), (3, '"2,Go,PC,,,"'), (4, '"3,Go,PC,7,c,bob"')]
    frame, kept = type(spark.range(0)), []
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda self, *level: kept.append(self.columns) or persist(self, *level))

    def deliver(records):
        rows = [(offset, "topic", 0, datetime(2020, 1, 1), value) for offset, value in records]
        spark.createDataFrame(rows, FEED_MESSAGES).coalesce(1).write.mode("append").parquet(f"{scratch}/live")
        G.consume(feed.records_stream(spark, f"{scratch}/live"), f"{scratch}/run", 2)
        return sorted(map(tuple, G.read_progress(spark, f"{scratch}/run", 2).collect()))

    assert deliver(first) == [(0, 2, True), (1, 2, True)]
    assert len(kept) == 1 and "line" in kept[0]
    assert deliver(second) == [(0, 2, True), (1, 2, True), (2, 1, False)]
    assert sorted(r["record_offset"] for r in G.read_reviews(spark, f"{scratch}/run").collect()) == [0, 3, 4]
    assert sorted(map(tuple, G.read_quarantine(spark, f"{scratch}/run").collect())) == [(1, "not_json", None), (2, "not_json", "")]


def test_only_quarantined_records_keep_their_raw_value(spark, scratch):
    # Records made up for the test: two valid ones, one of them repeated, and four that cannot be decoded.
    values = ['"1,Go,PC,9,c,ann"', '"2,Go,PC,,,"', None, "", '"no review"', '"x,Go,PC,9,c,ann"']
    rows = [(offset, "topic", 0, datetime(2020, 1, 1), value) for offset, value in [*enumerate(values), (0, values[0])]]
    spark.createDataFrame(rows, FEED_MESSAGES).write.parquet(f"{scratch}/live")
    more = {"raw": lambda decoded: decoded.select("record_offset", "value")}
    G.consume(feed.records_stream(spark, f"{scratch}/live"), f"{scratch}/run", more=more)
    raw = feed.read_batches(spark, f"{scratch}/run/raw", "record_offset bigint, value string")
    assert {r["record_offset"]: r["value"] for r in raw.collect()} == dict(enumerate([None, None, *values[2:]]))
    assert {r["record_offset"]: (r["reason"], r["value"]) for r in G.read_quarantine(spark, f"{scratch}/run").collect()} == {
        2: ("not_json", None), 3: ("not_json", ""), 4: ("field_count", '"no review"'), 5: ("bad_row_no", '"x,Go,PC,9,c,ann"'),
    }
    ratings = G.ratings_from_segments(G.read_segment_lines(spark, f"{scratch}/run"))
    assert sorted(map(tuple, ratings.collect())) == [(0, 0, "ann", "Go", 9), (0, 1, None, "Go", None)]


@pytest.fixture(scope="module")
def three_segments(spark, sf001, tmp_path_factory):
    """The sf0.01 feed cut into segments of 1,000 records, with models fitted."""
    run = str(tmp_path_factory.mktemp("feed") / "run")
    G.consume(G.stored_records(spark, sf001), run, 1000)
    models = G.fit_segment_models(spark, run, 1000)
    return run, models


def test_dictionaries_and_manifest_match_sql(sf001, three_segments):
    _, models = three_segments
    dictionaries = models.dictionaries().select("segment", "field", "label", "id", "rows")
    assert_matches(dictionaries, sf001, S.SEGMENT_DICTIONARIES.replace(str(S.SEGMENT_SIZE), "1000"))
    manifest = models.manifest().select("segment", "ratings", "users", "titles", "complete")
    assert_matches(manifest, sf001, S.SEGMENT_MODELS_FIT.replace(str(S.SEGMENT_SIZE), "1000"))


def _factors(models: SG.SegmentModels) -> dict:
    return {(r["segment"], r["field"], r["label"]): r["features"] for r in models.factors().collect()}


def test_refit_only_changed_segments(spark, three_segments, scratch):
    run, _ = three_segments
    lines = G.read_segment_lines(spark, run)
    models = SG.SegmentModels(spark, f"{scratch}/models")
    changed = []
    # Dropping segment 2's records changes only segment 2; the other models stay as they were.
    fewer = lines.where("NOT (segment = 2 AND record_offset % 2 = 0)")
    for part in (lines, lines, fewer):
        models.update(G.ratings_from_segments(part), G.segment_record_counts(part), 1000)
        changed.append((sorted(r["segment"] for r in models.segments().where("changed").collect()), _factors(models)))
    assert [segments for segments, _ in changed] == [[0, 1, 2], [], [2]]
    assert changed[0][1] == changed[1][1]
    kept = [{k: v for k, v in factors.items() if k[0] < 2} for _, factors in changed]
    assert kept[0] == kept[2] and changed[1][1] != changed[2][1]


def test_segment_without_scores_has_dictionaries_but_no_model(spark, scratch):
    # Ratings made up for the test.
    ratings = spark.createDataFrame(
        [(0, 0, "ann", "Chess", 9), (0, 1, "bob", "Chess", 7), (1, 2, "ann", "Go", None), (1, 3, None, "Go", 5)],
        "segment int, record_offset long, username string, title string, userscore int",
    )
    models = SG.SegmentModels(spark, f"{scratch}/models")
    models.update(ratings, ratings.groupBy("segment").agg(F.count("*").alias("records")), 2)
    assert {r["segment"] for r in models.manifest().collect()} == {0}
    assert {(r["label"], r["rows"]) for r in models.dictionaries().where("segment = 1").collect()} == {("ann", 1), ("Go", 2)}
    assert {r["segment"] for r in models.factors().collect()} == {0}


def test_first_fit_computes_each_rating_once(spark, scratch):
    # Ratings made up for the test, with repeated rows and missing names, titles and scores.
    rows = [(0, "ann", "Chess", 9), (0, "ann", "Chess", 9), (0, None, "Chess", 7), (0, "bob", None, 3), (0, "", "Go", None), (1, None, None, None)]
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(name):
        computed.add(1)
        return name

    ratings = spark.createDataFrame(rows, "segment int, username string, title string, userscore int")
    models = SG.SegmentModels(spark, f"{scratch}/models")
    models.update(ratings.withColumn("username", counted("username")), ratings.groupBy("segment").agg(F.count("*").alias("records")), 5)
    assert computed.value == len(rows)
    assert sorted(map(tuple, models.dictionaries().select("segment", "field", "label", "id", "rows").collect())) == [
        (0, "title", "Chess", 0, 3), (0, "title", "Go", 1, 1), (0, "user", "", 1, 1), (0, "user", "ann", 0, 2), (0, "user", "bob", 2, 1),
    ]
    assert [tuple(r) for r in models.manifest().select("segment", "ratings", "users", "titles", "complete").collect()] == [(0, 2, 1, 1, True)]


def test_factors_reproduce_ratings_of_low_rank(spark):
    # Scores made up for the test as products of a user's and a title's number, so that one factor explains them.
    rows = [(0, f"u{u}", f"t{t}", (1 + u % 3) * (1 + t % 4)) for u in range(30) for t in range(12)]
    ratings = spark.createDataFrame(rows, "segment int, username string, title string, userscore int")
    scored = SG.predict_scores(SG.fit_factors(ratings, reg=1e-4), ratings)
    assert R.rmse(scored, "userscore").first()["rmse"] < 0.05


def test_recommender_beats_half_the_score_range_on_held_out_ratings(spark, sf001):
    row = G.game_recommender_eval(spark, sf001).first()
    ratings = SG.usable_ratings(G.segment_ratings(spark, sf001))
    low, high = ratings.agg(F.min("userscore"), F.max("userscore")).first()
    assert row["segment"] == 0 and 0 < row["scored_rows"] < ratings.count() / 2
    assert 0 < row["rmse"] < high - low


@pytest.mark.parametrize("subject,partner", [("user", "title"), ("title", "user")])
def test_segment_top_lists_equal_brute_force(three_segments, subject, partner):
    _, models = three_segments
    factors = _factors(models)
    top = models.top_titles_per_user(10) if subject == "user" else models.top_users_per_title(10)
    lists: dict[tuple, list] = {}
    for r in sorted(top.collect(), key=lambda r: r["rank"]):
        lists.setdefault((r["segment"], r[SG.LABEL_FIELDS[subject]]), []).append(r["score"])
    assert set(lists) == {(s, label) for s, field, label in factors if field == subject}
    for segment, label in sorted(lists)[::50]:
        others = np.array([v for (s, field, _), v in factors.items() if s == segment and field == partner])
        best = np.sort(others @ np.array(factors[segment, subject, label]))[::-1][:10]
        assert lists[segment, label] == pytest.approx(best.tolist(), rel=1e-4, abs=1e-4)


def test_requests_route_to_their_segment_and_reject_unknown(spark, three_segments, scratch):
    run, models = three_segments
    d1 = models.dictionaries().where("segment = 1")
    user = d1.where("field = 'user'").orderBy("id").first()["label"]
    title = d1.where("field = 'title'").orderBy("id").first()["label"]
    # Requests made up for the test.
    reqs = spark.createDataFrame(
        [
            (1, 1, "items_for_user", user, None, 4),
            (2, 7, "items_for_user", user, None, 4),
            (3, 1, "pair_score", user, title, None),
            (4, 1, "users_for_item", None, title, 3),
            (5, 1, "items_for_user", "nobody at all", None, 4),
            (6, None, "pair_score", user, title, None),
            (7, 1, "users_for_item", None, title, 2_000_000_000),
        ],
        "request_id long, segment int, kind string, user_ref string, item_ref string, n int",
    )
    answers = G.answer_game_requests(spark, models, reqs, scratch)
    by_req: dict[int, list] = {}
    for r in answers.collect():
        by_req.setdefault(r["request_id"], []).append(r)
    assert sorted(by_req) == [1, 3, 4, 7]
    assert len(by_req[7]) == len({r["username"] for r in by_req[7]}) == d1.where("field = 'user'").count()
    assert [r["rank"] for r in sorted(by_req[1], key=lambda r: r["rank"])] == [1, 2, 3, 4]
    assert all(r["username"] == user for r in by_req[1])
    factors = _factors(models)
    pair = float(np.dot(factors[1, "user", user], factors[1, "title", title]))
    assert by_req[3][0]["score"] == pytest.approx(pair)
    rejected = {r["request_id"]: r["reason"] for r in spark.read.parquet(f"{scratch}/rejected_requests").collect()}
    assert rejected == {2: SG.REJECT_NO_MODEL, 6: SG.REJECT_NO_MODEL}


def test_segment_lag(spark, sf001, odd):
    for root in (sf001, odd):
        assert_matches(G.feed_segment_lag(spark, root), root, S.FEED_SEGMENT_LAG)
    small = G.feed_segment_lag(spark, sf001, 1000).collect()
    assert [r["segment"] for r in sorted(small, key=lambda r: r["segment"])] == [0, 1, 2]


def test_dictionaries_number_labels_like_string_indexer(spark, three_segments):
    from pyspark.ml.feature import StringIndexer

    run, models = three_segments
    ratings = G.ratings_from_segments(G.read_segment_lines(spark, run)).where("segment = 1")
    ours = {r["label"]: r["id"] for r in models.dictionaries().where("segment = 1 AND field = 'user'").collect()}
    indexer = StringIndexer(inputCol="username", outputCol="idx", handleInvalid="skip",
                            stringOrderType="frequencyDesc").fit(ratings.where("username IS NOT NULL"))
    theirs = {label: i for i, label in enumerate(indexer.labels)}
    assert ours == theirs


def test_stream_job_resumes_without_republishing_or_refitting(spark, sf001):
    import uuid

    from sparkmine.session import work_dir

    run_id = uuid.uuid4().hex
    first = sorted(map(tuple, G.stream_to_recommendations(spark, sf001, run_id).collect()))
    run = work_dir(spark, "stream_to_recommendations", run_id).replace("file:", "")
    models = SG.SegmentModels(spark, f"{run}/segment_models")
    published, versions = os.path.getmtime(f"{run}/topic"), models.segments().select("segment", "factors_version").collect()
    second = sorted(map(tuple, G.stream_to_recommendations(spark, sf001, run_id).collect()))
    assert first == second and len(first) > 0
    assert os.path.getmtime(f"{run}/topic") == published
    assert models.segments().select("segment", "factors_version").collect() == versions


def test_stored_models_answer_without_reading_the_feed(spark, sf001, monkeypatch):
    import uuid

    run_id = uuid.uuid4().hex
    first = sorted(map(tuple, G.segment_request_answers(spark, sf001, run_id).collect()))

    def unexpected(*_):
        raise AssertionError("the feed was read again")

    monkeypatch.setattr(G, "read_segment_lines", unexpected)
    assert sorted(map(tuple, G.segment_request_answers(spark, sf001, run_id).collect())) == first and first


def test_named_run_consumes_its_records_once(spark, sf001):
    import uuid

    from sparkmine.session import work_dir

    run_id = uuid.uuid4().hex
    first = G.feed_decode(spark, sf001, run_id).count()
    run = Path(work_dir(spark, f"game_feed/segments-of-{G.SEGMENT_SIZE}", run_id).replace("file:", ""))
    written = {path: path.stat().st_mtime for path in run.glob("reviews/*/*.parquet")}
    assert G.feed_decode(spark, sf001, run_id).count() == first > 0
    assert written == {path: path.stat().st_mtime for path in run.glob("reviews/*/*.parquet")}

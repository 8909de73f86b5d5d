"""Values and table layouts that real exports contain and the sample tables mostly lack."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sparkmine.functions.columns import lenient_int
from sparkmine.operators import recommend
from sparkmine.operators.explore import number_rows
from sparkmine.operators.sketches import approx_distinct_by
from sparkmine.plans import game_feed, garments, violation_tiers, violations
from sparkmine.sources.tables import VIOLATIONS
from sparkmine.streaming import feed


def test_feed_stored_as_a_folder_gives_the_same_rows(spark, sf0001, scratch):
    spark.read.parquet(f"{sf0001}/feed_messages.parquet").repartition(5).write.parquet(f"{scratch}/feed_messages.parquet")
    from_file = game_feed.feed_decode(spark, sf0001)
    from_folder = game_feed.feed_decode(spark, scratch)
    assert from_folder.count() == from_file.count() > 0
    assert from_folder.exceptAll(from_file).count() == 0


def test_ranks_have_no_gaps_when_other_columns_ride_along(spark, scratch):
    rows = spark.range(3_000_000).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 20).alias("payload"))
    number_rows(rows, [F.col("key")]).write.parquet(f"{scratch}/ranked")
    ranks = spark.read.parquet(f"{scratch}/ranked").agg(F.min("rank"), F.max("rank"), F.count_distinct("rank")).first()
    assert tuple(ranks) == (1, 3_000_000, 3_000_000)


@pytest.mark.parametrize(
    ("value", "reason", "title"),
    [
        (json.dumps('1,"T, one",PC,9,c,u\n'), None, "T, one"),
        ('"a" "b"', feed.NOT_JSON, None),
        ('"a"x"', feed.NOT_JSON, None),
        (json.dumps('1,"T,PC,9,c,u\n'), feed.FIELD_COUNT, None),
        (json.dumps('1,5" disc,PC,9,"a, b",u\n'), None, '5" disc'),
        (json.dumps('1,"",PC,9,,u\n'), None, ""),
    ],
)
def test_one_parser_decides_what_a_record_is(spark, value, reason, title):
    # Made-up records, some of them deliberately broken.
    row = feed.decode_records(spark.createDataFrame([(0, value)], "record_offset bigint, value string")).first()
    assert row["reason"] == reason
    if reason is None:
        assert row["fields"]["title"] == title
        assert row["fields"]["comment"] in ("c", "a, b", None)


def test_long_decimals_are_cut_and_not_rounded(spark):
    cases = {
        "7.99999999999999999999": 7, "2147483647.9999999999": 2147483647, "-7.99999999999999999999": -7, ".9": 0, "-.5": 0,
        "+5.": 5, "1e2": 100, "2147483648": None, "1.5.2": None, "-": None, "": None, " 6 ": 6,
    }
    got = spark.createDataFrame([(c,) for c in cases], "t string").select("t", lenient_int("t").alias("n")).collect()
    assert {r["t"]: r["n"] for r in got} == cases


def test_sketches_count_empty_strings(spark):
    table = spark.createDataFrame([("x", ""), ("x", "a"), ("x", "b"), ("x", None)], "g string, v string")
    assert approx_distinct_by(table, "g", "v", "n").first()["n"] == 3


def test_a_huge_list_length_returns_every_item_once(spark):
    ratings = spark.createDataFrame([(u, i, (u * i) % 5) for u in range(8) for i in range(6)], "user int, item int, rating int")
    model = recommend.fit_als(ratings, "user", "item", "rating")
    asked = spark.createDataFrame([(1, "items_for_user", 3, None, 2_000_000_000)], "request_id int, kind string, user int, item int, n int")
    answers = recommend.answer_requests(model, asked, "user_id", "item_id").collect()
    assert sorted(r["item_id"] for r in answers) == list(range(6))


def test_documents_are_written_encoded_once(spark, sf0001, scratch):
    returned = garments.garment_recommendations_json(spark, sf0001, f"{scratch}/documents")
    lines = [line for f in Path(f"{scratch}/documents").glob("part-*") for line in f.read_text().splitlines()]
    assert len(lines) == returned.count() > 0
    documents = [json.loads(line) for line in lines]
    assert all(isinstance(d["recommendations"], list) and d["recommendations"][0]["rank"] == 1 for d in documents)
    assert {r["user_id"] for r in returned.collect()} == {d["user_id"] for d in documents}


def test_unfinished_model_and_delivery_do_not_stop_a_job(spark, sf0001, scratch):
    (Path(scratch) / "model" / "metadata").mkdir(parents=True)
    assert garments.garment_request_answers(spark, sf0001, f"{scratch}/model").count() > 0

    run_id = Path(scratch).name
    run = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")) / "sparkmine" / "stream_to_recommendations" / run_id
    (run / "topic" / "broken" / "_temporary").mkdir(parents=True)
    game_feed.stream_to_recommendations(spark, sf0001, run_id)
    published = sum(len(f.read_text().splitlines()) for f in run.glob("topic/*/part-*"))
    assert published == game_feed.game_comments(spark, sf0001).count()


def test_equal_counts_and_empty_tables(spark, scratch):
    row = {name: None for name in VIOLATIONS.fieldNames()} | {"violation_id": 1, "violation_description": "NOISE"}
    for rows, tiers in (([row], 1), ([], 0)):
        folder = f"{scratch}/{tiers}"
        spark.createDataFrame(rows, VIOLATIONS).write.parquet(f"{folder}/violations.parquet")
        if tiers:
            assert violation_tiers.violation_frequency_tiers(spark, folder).count() == 1
        assert violation_tiers.violation_tiers_given_centres(spark, folder).count() == tiers
        assert None not in tuple(violations.violation_survey(spark, folder).first())

"""Mix sources to target weights by pivotal dependent rounding.

Each source gets a target number of words, so each of its documents has an expected number of copies:
the target divided by the words the source has. The whole part is taken as is. The fractions are rounded
in pairs: two documents trade expected words at random until one of them has a whole number of copies,
and the other carries on. A trade keeps the sum of expected words, so a source ends within about one
document of its target however it is split over tasks.

Tasks round buckets of documents; each leaves one unrounded document at most, and those meet again in
fewer buckets, as a tree, until one is left per source.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.llm.tables import WORD_PATTERN, beside_documents, stored

#: Documents per rounding task, and unrounded documents per task of the next level.
BUCKET_ROWS = 20_000

_ROUNDED = "doc_id bigint, no_id boolean, text_hash bigint, size bigint, rank int, source_size bigint, target double, bucket bigint, copies int, share double"


def _text_hash():
    """Tells rows apart that share a ``doc_id`` or have none."""
    return F.xxhash64("text", "source")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: float = 3.0) -> DataFrame:
    """Target words per source from ``sizes(source, size)``: ``source, rank, source_size, target``.

    Sources are numbered by code point with the missing source last, and take ``weights`` in turn. They share
    the total of all sizes by weight; no source gets more than ``max_repeats`` times its own size, and what
    that leaves over goes to the others by weight. The windows hold one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.col("rank"), F.lit(len(weights))) + 1)
    ranked = (
        totals.withColumn("rank", F.row_number().over(in_order) - 1)
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
    )
    # Sources with the least room per weight reach their limit first. In that order, `level` is the share per unit of
    # weight if exactly the sources before this one are at their limit; the true level is the highest of these.
    by_room = Window.orderBy(F.col("most") / F.col("weight"), "rank")
    everywhere = Window.partitionBy()
    before, after = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everywhere) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (
        ranked.withColumn("level", level)
        .withColumn("level", F.max("level").over(everywhere))
        .withColumn("target", F.least(F.col("most"), F.col("level") * F.col("weight")))
        .select("source", "rank", "source_size", "target")
    )


def pivotal_round(sizes: np.ndarray, shares: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, int, float]:
    """Round ``shares`` (between 0 and 1) to 0 or 1, keeping the sum of ``sizes * shares``.

    Returns the rounded shares, the position of the document left with a fraction (-1 if none) and its share.
    """
    taken = np.where(shares >= 1, 1, 0).astype(np.int32)
    open_rows = np.flatnonzero((shares > 0) & (shares < 1) & (sizes > 0))
    draws = rng.random(len(open_rows))
    held, held_words = -1, 0.0
    for draw, row in zip(draws.tolist(), open_rows.tolist()):
        size = float(sizes[row])
        words = shares[row] * size
        if held < 0:
            held, held_words = row, words
            continue
        held_size, both = float(sizes[held]), held_words + words
        low, high = max(0.0, both - size), min(held_size, both)
        new_held = high if draw * (high - low) < held_words - low else low
        rest = both - new_held
        # Whoever reached a whole copy leaves; rounding errors are far smaller than a word.
        if new_held <= 1e-6 or new_held >= held_size - 1e-6:
            taken[held] = int(new_held > held_size / 2)
            held, held_words = (-1, 0.0) if rest <= 1e-6 or rest >= size - 1e-6 else (row, rest)
            if held < 0:
                taken[row] = int(rest > size / 2)
        else:
            taken[row] = int(rest > size / 2)
            held_words = new_held
    return taken, held, (held_words / float(sizes[held]) if held >= 0 else 0.0)


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    max_repeats: float = 3.0,
    seed: int = 0,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """How often the mix takes each document: ``doc_id, text_hash, size, source_size, target, copies``.

    ``size`` counts words (a missing or empty text has none, and is never taken). One row comes back for each
    row of ``documents``, repeated rows included; each is drawn by itself. Equal inputs give equal results.
    An empty table gives an empty result.
    """
    sized = stored(
        documents.select(
            "doc_id", "source", _text_hash().alias("text_hash"),
            F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint").alias("size")
        ),
        "mix-sizes",
    )
    targets = source_targets(sized, weights, max_repeats)
    buckets = max(1, -(-sized.count() // bucket_rows))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(expected + 1e-12).cast("int")
    open_rows = (
        sized.join(targets, sized["source"].eqNullSafe(targets["source"]))
        .select("doc_id", "text_hash", "size", "rank", "source_size", "target")
        .withColumn("bucket", F.pmod(F.xxhash64(F.coalesce("doc_id", "text_hash"), F.lit(seed)), F.lit(buckets)))
        # pandas would turn a column of whole numbers with gaps into floats, which changes large ids.
        .withColumn("no_id", F.col("doc_id").isNull())
        .withColumn("doc_id", F.coalesce("doc_id", F.lit(0)))
        .withColumn("copies", whole)
        .withColumn("share", F.greatest(F.lit(0.0), expected - whole))
    )

    def round_bucket(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["no_id", "doc_id", "size", "copies", "text_hash"], kind="stable", ignore_index=True)
        rng = np.random.default_rng([seed, int(key[0]), int(key[1]), len(rows)])
        order = rng.permutation(len(rows))
        rows = rows.iloc[order].reset_index(drop=True)
        taken, held, share = pivotal_round(rows["size"].to_numpy(), rows["share"].to_numpy(), rng)
        rows["copies"] += taken
        rows["share"] = 0.0
        if held >= 0:
            rows.loc[held, "share"] = share
        return rows

    done: DataFrame | None = None
    while True:
        level = stored(open_rows.groupBy("rank", "bucket").applyInPandas(round_bucket, _ROUNDED), "mix-rounding")
        if buckets == 1:
            # One document per source still has a fraction: it goes to the nearer whole number.
            level = level.withColumn("copies", F.col("copies") + F.when(F.col("share") >= 0.5, 1).otherwise(0))
            done = level if done is None else done.unionByName(level)
            break
        settled = level.where("share = 0")
        done = settled if done is None else done.unionByName(settled)
        buckets = -(-buckets // bucket_rows)
        open_rows = level.where("share > 0").withColumn("bucket", F.pmod("bucket", F.lit(buckets)))
    doc_id = F.when(~F.col("no_id"), F.col("doc_id")).alias("doc_id")
    return done.select(doc_id, "text_hash", "size", "source_size", "target", "copies")


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, with ``copy_no`` from 1.

    Rows that share ``doc_id``, text and source share their number of copies, also without a ``doc_id``.
    """
    keys = F.col("doc_id").alias("__doc_id"), F.col("text_hash").alias("__text_hash")
    copies = mix_sources(documents, **options).groupBy(*keys).agg(F.max("copies").alias("__copies")).where("__copies > 0")
    copies = beside_documents(stored(copies, "mix-copies"))
    own = [c for c in documents.columns if c != "copy_no"]
    same = F.col("doc_id").eqNullSafe(F.col("__doc_id")) & (_text_hash() == F.col("__text_hash"))
    return documents.join(copies, same).select(*own, F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias("copy_no"))

"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

Two fingerprints are linked when few of their 64 bits differ. Candidates are found with a covering family of bit
masks: every bit gets a non-zero vector of ``distance + 1`` binary digits, and there is one mask for each non-zero
vector, holding the bits whose vectors have an odd product with it. However ``distance`` bits are chosen, some mask
avoids them all, so every pair within the distance agrees on all bits of some mask: no link is missed.

Equal fingerprints are merged before the search. A bucket with too many different fingerprints for one task is dealt
out again by a covering family over the bits its mask leaves free. About half of the free bits are fixed each
time, which bounds what a bucket can hold.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.components import connected_components
from sparkmine.llm.tables import beside_documents, map_batches, stored

BITS = 64
HASH_SEED = 42
#: Different fingerprints that one task compares with each other.
BUCKET_PRINTS = 2_048


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of the shingles of ``shingle`` words, letters A-Z lower-cased; 0 without words."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        shingles, count = [b" ".join(words)], 1
    else:
        shingles, count = map(b" ".join, zip(*(words[i:] for i in range(shingle)))), len(words) - shingle + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, count)
    set_bits = np.zeros(BITS, np.int64)
    for first in range(0, count, 65_536):
        part = hashes[first : first + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > count, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, print`` for every document, the fingerprint as a signed integer."""

    def start():
        def prints(rows: dict[str, list]) -> dict[str, list]:
            values = np.array([fingerprint(text, shingle) for text in rows["text"]], np.uint64)
            return {"doc_id": rows["doc_id"], "print": values.view(np.int64)}

        return prints

    return map_batches(documents, ["doc_id", "text"], "doc_id bigint, print bigint", start)


def covering_masks(free_bits: list[int], distance: int) -> list[int]:
    """Masks over ``free_bits`` of which one at least avoids any ``distance`` of them."""
    vectors = 2 ** (distance + 1)
    return [
        sum(1 << bit for place, bit in enumerate(free_bits) if ((place % (vectors - 1) + 1) & chosen).bit_count() % 2)
        for chosen in range(1, vectors)
    ]


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def bucket_links(prints: list[int], distance: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints of one bucket as all pairs within ``distance`` would, at most one each."""
    values = np.array(prints, np.int64)
    waiting = np.ones(len(values), bool)
    links = []
    for first in range(len(values)):
        if not waiting[first]:
            continue
        waiting[first] = False
        reached = [first]
        while reached:
            near = waiting & (np.bitwise_count((values ^ values[reached.pop()]).view(np.uint64)) <= distance)
            found = np.flatnonzero(near)
            waiting[found] = False
            reached.extend(found.tolist())
            links.extend((prints[first], prints[i]) for i in found.tolist())
    return links


def near_links(prints: DataFrame, distance: int = 3, bucket_prints: int = BUCKET_PRINTS) -> DataFrame:
    """Links ``left, right`` that connect the different values of ``prints(print)`` within ``distance`` bits."""
    spark = prints.sparkSession

    def start():
        def compare(rows: dict[str, list]) -> dict[str, list]:
            links = [link for bucket in rows["prints"] for link in bucket_links(bucket, distance)]
            return {"left": [a for a, _ in links], "right": [b for _, b in links]}

        return compare

    masks = {0: 0}
    waiting = stored(prints.select("print", F.lit(0).cast("bigint").alias("path")), "simhash-paths")
    links: DataFrame | None = None
    while True:
        finer = [
            (path, path * 2 ** (distance + 1) + number, fixed | mask)
            for path, fixed in masks.items()
            for number, mask in enumerate(covering_masks([b for b in range(BITS) if not fixed >> b & 1], distance), 1)
        ]
        masks = {path: mask for _, path, mask in finer}
        table = spark.createDataFrame([(a, b, _signed(m)) for a, b, m in finer], "path bigint, finer bigint, mask bigint")
        dealt = waiting.join(F.broadcast(table), "path").select(
            "print", F.col("finer").alias("path"), F.col("print").bitwiseAND(F.col("mask")).alias("kept_bits")
        )
        sizes = dealt.groupBy("path", "kept_bits").agg(F.count("*").alias("bucket_size")).where("bucket_size > 1")
        shared = stored(dealt.join(sizes, ["path", "kept_bits"]), "simhash-buckets")
        buckets = (
            shared.where(F.col("bucket_size") <= bucket_prints)
            .groupBy("path", "kept_bits")
            .agg(F.collect_list("print").alias("prints"))
        )
        found = map_batches(buckets, ["prints"], "left bigint, right bigint", start)
        links = found if links is None else links.unionByName(found)
        waiting = shared.where(F.col("bucket_size") > bucket_prints).select("print", "path").distinct()
        if waiting.isEmpty():
            return links


def near_duplicate_groups(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id, print, component_id`` for every document.

    Documents are linked when their fingerprints differ in ``distance`` bits or fewer; ``component_id`` is the
    smallest ``doc_id`` that links lead to, the document's own included. Missing and empty texts have fingerprint 0
    and are linked like any other. Rows without a ``doc_id`` take part; a group of only such rows has no id.
    """
    printed = stored(fingerprints(documents, shingle), "simhash-prints")
    different = stored(printed.groupBy("print").agg(F.min("doc_id").alias("first_doc")), "simhash-different")
    members = connected_components(near_links(different, distance)).withColumnRenamed("node", "print")
    grouped = different.join(members, "print", "left").withColumn("root", F.coalesce("root", "print"))
    named = grouped.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    component_of = grouped.join(named, "root").select("print", "component_id")
    return printed.join(component_of, "print").select("doc_id", "print", "component_id")


def keep_one_of_each_group(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """The documents without the later members of each near-duplicate group, and without repeated rows.

    The document with the smallest ``doc_id`` stays. Rows without a ``doc_id`` stay too.
    """
    groups = stored(near_duplicate_groups(documents, shingle, distance), "simhash-groups")
    later = groups.where("doc_id <> component_id").select("doc_id")
    kept = documents.join(beside_documents(later), "doc_id", "left_anti")
    repeated = stored(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"), "simhash-repeated")
    if repeated.isEmpty():
        return kept.select(*documents.columns)
    repeated = beside_documents(repeated)
    text_hash = "__text_hash"
    once = (
        kept.join(repeated, "doc_id", "left_semi")
        .withColumn(text_hash, F.xxhash64("text"))
        .dropDuplicates(["doc_id", text_hash])
        .drop(text_hash)
    )
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(*documents.columns)

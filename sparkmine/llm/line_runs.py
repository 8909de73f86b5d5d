"""Remove repeated runs of lines, wherever in the corpus they were seen before.

The corpus is one long sequence of line ids, one document after the other. Its suffix array brings suffixes that
begin alike next to each other; an interval of the array whose longest common prefix reaches a certain length is a run
of lines that occurs several times. The intervals are found by prefix doubling: the name of the ``2n`` lines from some
place is made of the names of the ``n`` lines there and of the ``n`` lines after them, so equal names mean equal
runs. Names are 128-bit fingerprints and can therefore be given in every task alone; one exchange then gathers each
interval. The alphabetical order of the intervals plays no part and is not computed.

A run counts from ``least_words`` words on. Every longer repeated run is the union of its shortest parts that still
have so many words, so it is enough to name, for each line, the shortest such part that begins there and the
shortest that ends there. All occurrences but the first are deleted.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.tables import WHITE_SPACE, WORD_PATTERN, beside_documents, map_batches, stored

LEAST_WORDS = 50

_RUNS = "doc_id bigint, body bigint, place int, line_nos array<int>, name_a bigint, name_b bigint"


def corpus_lines(documents: DataFrame) -> DataFrame:
    """Every line that has a word: its document, place among these lines, line number, 128-bit id and words.

    Lines are compared without white space at their ends. ``body`` is a hash of the document's text: repeated rows
    of a document count as one.
    """
    lines = F.transform(
        F.split("text", "\n", -1), lambda line, i: F.struct(i.alias("line_no"), F.btrim(line, F.lit(WHITE_SPACE)).alias("line"))
    )
    return documents.select(
        "doc_id", F.xxhash64("text").alias("body"), F.posexplode(F.filter(lines, lambda x: x["line"] != "")).alias("place", "at")
    ).select(
        "doc_id",
        "body",
        "place",
        "at.line_no",
        F.xxhash64("at.line").alias("id_a"),
        F.xxhash64(F.lit(1), "at.line").alias("id_b"),
        F.regexp_count("at.line", F.lit(WORD_PATTERN)).alias("words"),
    )


def _pair_names(left: np.ndarray, right: np.ndarray, salt: int) -> np.ndarray:
    """64-bit names for pairs of names, well mixed."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + (right ^ np.uint64(salt))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def shortest_runs(breaks: np.ndarray, words: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the shortest runs with ``least_words`` words that begin or end at each line.

    ``breaks`` marks lines that do not follow on the line before them; no run crosses these.
    """
    count = len(words)
    sums = np.concatenate([[0], np.cumsum(words)])
    part = np.cumsum(breaks)
    part_start = np.searchsorted(part, part, "left")
    part_end = np.searchsorted(part, part, "right")
    places = np.arange(count)
    ends = np.searchsorted(sums, sums[:-1] + least_words, "left")
    forward = ends <= part_end
    starts = np.searchsorted(sums, sums[1:] - least_words, "right") - 1
    backward = (starts >= part_start) & (sums[1:] >= least_words)
    runs = np.concatenate(
        [np.stack([places[forward], ends[forward]], 1), np.stack([starts[backward], places[backward] + 1], 1)]
    )
    runs = np.unique(runs, axis=0)
    return runs[:, 0], runs[:, 1]


def run_names(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, salt: int) -> np.ndarray:
    """Name of each run by prefix doubling: from the two longest powers of two that cover it."""
    lengths = ends - starts
    names = np.zeros(len(starts), np.uint64)
    level, width = ids.astype(np.uint64), 1
    while len(starts) and width <= lengths.max():
        here = (lengths >= width) & (lengths < 2 * width)
        halves = _pair_names(level[starts[here]], level[ends[here] - width], salt)
        names[here] = _pair_names(halves, lengths[here].astype(np.uint64), salt)
        level, width = _pair_names(level[:-width], level[width:], salt), 2 * width
    return names


def repeated_runs(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id, body, line_nos`` for each run of lines that occurred before."""
    lines = stored(corpus_lines(documents), "line-ids")
    # Only lines that occur twice can be part of a repeated run.
    twice = lines.groupBy("id_a", "id_b").agg(F.count("*").alias("n")).where("n > 1").select("id_a", "id_b")
    of_document = (
        lines.join(twice, ["id_a", "id_b"])
        .groupBy("doc_id", "body")
        .agg(F.array_sort(F.collect_set(F.struct("place", "line_no", "words", "id_a", "id_b"))).alias("lines"))
    )

    def start():
        def find(rows: dict[str, list]) -> dict[str, list]:
            flat = [(i, *line.values()) for i, lines in enumerate(rows["lines"]) for line in lines]
            owner, place, line_no, words, id_a, id_b = np.array(flat, np.int64).reshape(-1, 6).T
            follows = (np.diff(owner) == 0) & (np.diff(place) == 1)
            starts, ends = shortest_runs(np.concatenate([[True], ~follows]), words, least_words)
            return {
                "doc_id": [rows["doc_id"][i] for i in owner[starts].tolist()],
                "body": [rows["body"][i] for i in owner[starts].tolist()],
                "place": place[starts],
                "line_nos": [line_no[a:b] for a, b in zip(starts.tolist(), ends.tolist())],
                "name_a": run_names(id_a, starts, ends, 1).view(np.int64),
                "name_b": run_names(id_b, starts, ends, 2).view(np.int64),
            }

        return find

    runs = stored(map_batches(of_document, ["doc_id", "body", "lines"], _RUNS, start), "line-runs")
    occurrence = F.struct("doc_id", "body", "place")
    intervals = (
        runs.groupBy("name_a", "name_b")
        .agg(F.min(occurrence).alias("first"), F.max(occurrence).alias("last"))
        .where("first <> last")
    )
    return runs.join(intervals, ["name_a", "name_b"]).where(occurrence > F.col("first")).select("doc_id", "body", "line_nos")


def repeated_lines_of_documents(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id, body, removed_lines``: the line numbers (from 0) to delete, for documents that have any.

    A missing or empty text has none. Documents are in order of ``doc_id``, those without one first.
    """
    return (
        repeated_runs(documents, least_words)
        .select("doc_id", "body", F.explode("line_nos").alias("line_no"))
        .groupBy("doc_id", "body")
        .agg(F.array_sort(F.collect_set("line_no")).alias("removed_lines"))
    )


def remove_repeated_lines(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents without the later copies of repeated runs, in their own columns.

    ``n_chars`` follows the new text where the column exists. A document that loses all its words goes; other
    documents stay as they are, those without text included.
    """
    found = repeated_lines_of_documents(documents, least_words).select(
        F.col("doc_id").alias("__doc"), F.col("body").alias("__body"), F.col("removed_lines").alias("__removed")
    )
    found = beside_documents(stored(found, "line-removals"))
    same = documents["doc_id"].eqNullSafe(found["__doc"]) & (F.xxhash64(documents["text"]) == found["__body"])
    left = F.array_join(
        F.filter(F.split("text", "\n", -1), lambda line, i: ~F.array_contains("__removed", i)), "\n"
    )
    cleaned = (
        documents.join(found, same, "left")
        .withColumn("text", F.when(F.col("__removed").isNull(), F.col("text")).otherwise(left))
        .where(F.col("__removed").isNull() | (F.btrim("text", F.lit(WHITE_SPACE)) != ""))
    )
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("__removed").isNull(), F.col("n_chars")).otherwise(length))
    return cleaned.select(*documents.columns)

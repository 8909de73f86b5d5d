"""Compress vectors to a few bytes each with learnt codebooks.

A vector is cut into equal parts, and each part is replaced by the number of the nearest entry of its codebook. Entries
start as parts of given vectors and move to the mean of their parts in a few rounds.

The search for the nearest entry saves exact distances. Every part knows its distances to a few fixed pivots, computed
once. The distance between a part and an entry is at least the difference of their distances to any pivot. These
lower bounds put the entries in order and rule most of them out; distances of the others are computed in whole
numbers, so results do not depend on the pivots.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparkmine.llm.tables import arrow_schema_of, stored, to_batch

#: Steps per unit of a vector component.
STEPS = 1024
#: Vectors searched at a time, and entries whose distance is computed before the bounds rule others out.
BLOCK_ROWS, FIRST_LOOK = 1024, 4


@dataclass(frozen=True)
class Compressed:
    """``vectors`` holds ``vec_id, label, codes, error``; ``codebooks`` is indexed by part, entry and position."""

    vectors: DataFrame
    codebooks: np.ndarray

    def codebooks_digest(self) -> str:
        """SHA-256 of all components as decimal numbers, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances between whole-number points, one row per point."""
    return ((points[:, None, :] - others[None, :, :]) ** 2).sum(axis=2)


def choose_pivots(entries: np.ndarray, count: int) -> np.ndarray:
    """Entries far from each other: each next one has the largest sum of distances to those before."""
    far = np.sqrt(distances(entries, entries))
    chosen = [0]
    total = far[0].copy()
    while len(chosen) < min(count, len(entries)):
        total[chosen[-1]] = -1.0
        chosen.append(int(total.argmax()))
        total += np.where(total < 0, 0.0, far[chosen[-1]])
    return entries[chosen]


def nearest_entries(
    points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Number and squared distance of each point's nearest entry, and how many distances that took.

    Of equally near entries the first one wins. Points and entries are whole numbers.
    """
    count = len(entries)
    entry_to_pivots = np.sqrt(distances(entries, pivots)).astype(np.float32)
    bounds = np.zeros((len(points), count), np.float32)
    for i in range(len(pivots)):
        np.maximum(bounds, np.abs(to_pivots[:, i, None] - entry_to_pivots[None, :, i]), out=bounds)
    # Single precision is off by less than a millionth of the largest distance.
    bounds -= np.float32(1e-6) * max(to_pivots.max(initial=0), entry_to_pivots.max(initial=0))

    # Whole numbers below 2^53 are exact in double precision, whose products are fast. A key holds a distance and an entry
    # number, so that the least key is the nearest, first entry.
    exact, exact_entries = points.astype(np.float64), entries.astype(np.float64)
    scaled, lengths = exact_entries * (-2 * count), (exact**2).sum(axis=1) * count
    entry_keys = (exact_entries**2).sum(axis=1) * count + np.arange(count)
    look = min(FIRST_LOOK, count)
    likely = np.argpartition(bounds, look - 1, axis=1)[:, :look]
    best = (np.einsum("ij,ikj->ik", exact, scaled[likely]) + entry_keys[likely]).min(axis=1) + lengths
    np.put_along_axis(bounds, likely, np.inf, axis=1)
    # A distance equal to the bound may still win by its number, so only larger bounds are ruled out.
    reach = np.sqrt(best // count).astype(np.float32) * np.float32(1 + 1e-6)
    best -= lengths
    looked = likely.size
    for number, possible in enumerate(np.ascontiguousarray((bounds <= reach[:, None]).T)):
        rows = np.flatnonzero(possible)
        best[rows] = np.minimum(best.take(rows), exact.take(rows, axis=0) @ scaled[number] + entry_keys[number])
        looked += len(rows)
    best = (best + lengths).astype(np.int64)
    return best % count, best // count, looked


def _matrix(column: pa.Array, dtype) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def _whole_vectors(vectors: DataFrame, column: str, parts: int, entries: int) -> tuple[DataFrame, int]:
    """``vec_id, label, numbers``: usable vectors in whole steps, all of one length, and the length of a part."""
    usable = vectors.where(F.forall(column, lambda x: F.abs(x) < float("inf"))).select(
        "vec_id", "label", F.transform(column, lambda x: F.floor(x * F.lit(float(STEPS)))).alias("numbers")
    )
    longest, low, high = usable.agg(F.max(F.size("numbers")), F.min(F.array_min("numbers")), F.max(F.array_max("numbers"))).first()
    width = -(-(longest or 0) // parts)
    if width and 4 * width * max(-low, high) ** 2 * entries >= 2**53:
        raise ValueError("vector components are too large for exact distances in double precision")
    missing = F.array_repeat(F.lit(0).cast("bigint"), F.lit(width * parts) - F.size("numbers"))
    return usable.withColumn("numbers", F.concat("numbers", missing)), width


def compress_vectors(
    vectors: DataFrame, column: str = "embedding", parts: int = 4, entries: int = 256, rounds: int = 4, pivots: int = 8
) -> Compressed:
    """Codes of every vector in ``vectors(vec_id, label, <column>)`` and the codebooks behind them.

    Components count in steps of 1/1024, rounded down. Codebooks start from the vectors with the smallest ``vec_id``
    (a missing one comes last, equal ones go by their components); with fewer vectors than ``entries`` they are smaller.
    Vectors that are missing, or have a missing or infinite component or one that is not a number, are left out. Shorter
    vectors count as if zeros followed. Repeated rows each get a code; an empty table gives an empty result. Components
    too large for exact distances raise an error.
    """
    whole, width = _whole_vectors(vectors, column, parts, entries)
    first = [row["numbers"] for row in whole.orderBy(F.col("vec_id").asc_nulls_last(), "numbers").limit(entries).collect()]
    books = np.array(first, np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)
    fixed = [choose_pivots(book, pivots) if len(book) and width else book[:0] for book in books]
    ids = [whole.schema["vec_id"], whole.schema["label"]]

    def add_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = _matrix(batch["numbers"], np.int64).reshape(batch.num_rows, parts, width)
            columns = {name: batch[name] for name in ("vec_id", "label")}
            far = np.concatenate([np.sqrt(distances(numbers[:, i], fixed[i])) for i in range(parts)], axis=1)
            columns |= {"numbers": batch["numbers"].cast(pa.list_(pa.int64())), "to_pivots": list(far.astype(np.float32))}
            yield to_batch(columns, with_distances)

    known = StructType(ids + StructType.fromDDL("numbers array<bigint>, to_pivots array<float>").fields)
    with_distances = to_arrow_schema(known)
    if not len(first) or not width:
        coded = whole.select("vec_id", "label", F.array_repeat(F.lit(0), parts).alias("codes"), F.lit(0).cast("bigint").alias("error"))
        return Compressed(coded, books)
    table = stored(whole.mapInArrow(add_distances, known), "vector-parts")

    def assign(batch: pa.RecordBatch, books: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Blocks of rows with their parts, codes and squared distances."""
        numbers = _matrix(batch["numbers"], np.int64).reshape(batch.num_rows, parts, width)
        to_pivots = _matrix(batch["to_pivots"], np.float32).reshape(batch.num_rows, parts, -1)
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            rows = slice(start, start + BLOCK_ROWS)
            found = [nearest_entries(numbers[rows, i], to_pivots[rows, i], books[i], fixed[i])[:2] for i in range(parts)]
            yield rows, numbers[rows], np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)

    sums_schema = "part int, entry int, members bigint, sums array<bigint>"
    arrow_sums = arrow_schema_of(sums_schema)
    for _ in range(rounds):

        def add_up(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            sums, members = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                for _, numbers, codes, _ in assign(batch, books):
                    for i in range(parts):
                        np.add.at(sums[i], codes[:, i], numbers[:, i])
                        members[i] += np.bincount(codes[:, i], minlength=books.shape[1])
            part, entry = np.nonzero(members)
            columns = {"part": part, "entry": entry, "members": members[part, entry], "sums": list(sums[part, entry])}
            yield to_batch(columns, arrow_sums)

        totals = table.mapInArrow(add_up, sums_schema).groupBy("part", "entry").agg(
            F.sum("members").alias("members"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums")
        )
        books = books.copy()
        for row in totals.collect():  # at most one row per entry
            books[row["part"], row["entry"]] = np.array(row["sums"], np.int64) // row["members"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, codes, errors in assign(batch, books):
                own = batch.slice(rows.start, len(codes))
                columns = {"vec_id": own["vec_id"], "label": own["label"], "codes": list(codes), "error": errors.sum(axis=1)}
                yield to_batch(columns, arrow_coded)

    coded = StructType(ids + StructType.fromDDL("codes array<int>, error bigint").fields)
    arrow_coded = to_arrow_schema(coded)
    return Compressed(stored(table.mapInArrow(encode, coded), "vector-codes"), books)

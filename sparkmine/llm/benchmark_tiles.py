"""Benchmark decontamination by greedy string tiling.

A training document that holds most of a test item gives the answer away, also when its sentences come in another
order. Test items are indexed by their windows of ``shortest`` words. Documents that share such seed windows with
an item are tiled: the longest common run of words not yet marked is marked in both texts, again and again, until no
run of ``shortest`` words is left. The share of the item under tiles is its coverage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.tables import map_batches, stored

SHORTEST_TILE = 5
LEAST_COVERAGE = 0.8
#: Characters of test items that are held in memory at once; more items mean more passes over the documents.
SLICE_CHARS = 50_000_000
#: Pairs of equal windows that are held in memory at once.
PAIRS_PER_STEP = 1_000_000

_WORD = re.compile(r"\w+")
#: Letters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, Tai, Javanese, Japanese and Chinese.
_UNSPACED = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u1950-\u19df\u1a20-\u1aaf\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff"
    "\u3400-\u4dbf\u4e00-\u9fff\ua980-\ua9df\uaa60-\uaadf\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]"
)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[str]:
    """Words in lower case; in scripts without spaces every character is a word."""
    text = (text or "").lower()
    return _WORD.findall(text if text.isascii() else _UNSPACED.sub(r" \g<0> ", text))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Karp-Rabin hash of every window of ``width`` word numbers."""
    count = len(words) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    values = words.astype(np.uint64)
    hashes = values[:count].copy()
    for i in range(1, width):
        hashes = hashes * _BASE + values[i : i + count]
    return hashes


def _all_free(free: np.ndarray, width: int) -> np.ndarray:
    """Starts of the windows whose words are all unmarked."""
    if len(free) < width:
        return np.empty(0, np.int64)
    sums = np.concatenate([[0], np.cumsum(free)])
    return np.flatnonzero(sums[width:] - sums[:-width] == width)


def _longest_runs(text, item, text_free, item_free, width, pairs_per_step=PAIRS_PER_STEP) -> np.ndarray:
    """The longest common unmarked runs, of at least ``width`` words: rows of length, text start and item start.

    Equal windows are paired for one stretch of the text after the other. Runs that reach the end of a stretch are carried
    into the next, so that memory stays bounded for texts that repeat themselves.
    """
    none = np.empty((0, 3), np.int64)
    text_starts, item_starts = _all_free(text_free, width), _all_free(item_free, width)
    if not len(text_starts) or not len(item_starts):
        return none
    text_keys, item_keys = window_hashes(text, width)[text_starts], window_hashes(item, width)[item_starts]
    order = np.argsort(item_keys, kind="stable")
    low, high = np.searchsorted(item_keys[order], text_keys, "left"), np.searchsorted(item_keys[order], text_keys, "right")
    paired = np.flatnonzero(high > low)
    if not len(paired):
        return none
    text_starts, low, counts = text_starts[paired], low[paired], (high - low)[paired]
    stretch = (np.cumsum(counts) - counts) // pairs_per_step
    edges = [0, *(np.flatnonzero(np.diff(stretch)) + 1).tolist(), len(paired)]
    carried, carried_from = np.zeros(len(item) + 1, np.int64), -2
    longest, runs = width, []
    for first, last in zip(edges, edges[1:]):
        times, base = counts[first:last], low[first:last]
        a = np.repeat(text_starts[first:last], times)
        b = item_starts[order[np.arange(times.sum()) + np.repeat(base - np.cumsum(times) + times, times)]]
        same = np.ones(len(a), bool)
        for i in range(width):  # equal hashes are only candidates
            same &= text[a + i] == item[b + i]
        a, b = a[same], b[same]
        # Seeds one step apart on a diagonal belong to one run.
        order_here = np.argsort(a - b, kind="stable")
        a, b = a[order_here], b[order_here]
        begins = np.flatnonzero(np.concatenate([[True], (np.diff(a) != 1) | (np.diff(b) != 1)]))[: len(a)]
        seeds = np.diff(np.concatenate([begins, [len(a)]]))
        a, b = a[begins], b[begins]
        before = np.where((a == carried_from + 1) & (b > 0), carried[b - 1], 0)
        a, b, seeds = a - before, b - before, seeds + before
        carried[:], carried_from = 0, text_starts[last - 1]
        still_open = a + seeds - 1 == carried_from
        carried[(b + seeds - 1)[still_open]] = seeds[still_open]
        lengths = seeds + width - 1
        longest = max(longest, lengths.max(initial=0))
        runs.append(np.stack([lengths, a, b], axis=1)[lengths == longest])
    found = np.concatenate(runs)
    found = found[found[:, 0] == longest]
    return found[np.lexsort((found[:, 1], found[:, 1] - found[:, 2]))]


def greedy_tiles(text: np.ndarray, item: np.ndarray, shortest: int = SHORTEST_TILE) -> list[tuple[int, int, int]]:
    """Tiles ``(text start, item start, length)`` of two sequences of word numbers, the longest first."""
    text_free, item_free = np.ones(len(text), bool), np.ones(len(item), bool)
    tiles = []
    while True:
        runs = _longest_runs(text, item, text_free, item_free, shortest)
        if not len(runs):
            return tiles
        for length, a, b in runs.tolist():
            if item_free[b] and item_free[b + length - 1] and text_free[a : a + length].all() and item_free[b : b + length].all():
                text_free[a : a + length] = item_free[b : b + length] = False
                tiles.append((a, b, length))


class ItemIndex:
    """Test items by their seed windows, for looking up whole documents."""

    def __init__(self, items: list[tuple], shortest: int):
        self.shortest = shortest
        self.vocabulary: dict[str, int] = {}
        self.ids, self.texts = [], []
        self.short: dict[tuple[str, ...], list] = {}
        for item_id, text in items:
            words = words_of(text)
            if 0 < len(words) < shortest:
                self.short.setdefault(tuple(words), []).append(item_id)
            numbers = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
            self.ids.append(item_id)
            self.texts.append(np.array(numbers, np.int64))
        hashes = [window_hashes(text, shortest) for text in self.texts]
        keys = np.concatenate([*hashes, np.empty(0, np.uint64)])
        self._order = np.argsort(keys, kind="stable")
        self._keys = keys[self._order]
        self._item = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])[self._order]
        self._place = np.concatenate([*(np.arange(len(h)) for h in hashes), np.empty(0, np.int64)]).astype(np.int64)[self._order]

    def leaks(self, text: str | None, least_coverage: float) -> list[tuple]:
        """``(item id, coverage, tiles)`` of the items that ``text`` covers to ``least_coverage`` or more."""
        found = []
        if self.short and text:
            lines = {tuple(words_of(line)) for line in text.splitlines()}
            found = [(item_id, 1.0, 1) for line in lines & self.short.keys() for item_id in self.short[line]]
        return found + self._tiled(words_of(text), least_coverage)

    def _tiled(self, words: list[str], least_coverage: float) -> list[tuple]:
        numbers = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))
        starts = _all_free(numbers > 0, self.shortest)
        if not len(starts) or not len(self._keys):
            return []
        keys = np.unique(window_hashes(numbers, self.shortest)[starts])
        low, high = np.searchsorted(self._keys, keys, "left"), np.searchsorted(self._keys, keys, "right")
        counts = high - low
        if not counts.any():
            return []
        seeds = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
        found = []
        for item in np.unique(self._item[seeds]).tolist():
            words_of_item = self.texts[item]
            # Tiles can only lie where seeds do, so seeds bound the coverage from above.
            reach = np.zeros(len(words_of_item), bool)
            places = self._place[seeds[self._item[seeds] == item]]
            for i in range(self.shortest):
                reach[places + i] = True
            if reach.sum() < least_coverage * len(reach):
                continue
            tiles = greedy_tiles(numbers, words_of_item, self.shortest)
            coverage = sum(length for _, _, length in tiles) / len(words_of_item)
            if coverage >= least_coverage:
                found.append((self.ids[item], coverage, len(tiles)))
        return found


@lru_cache(maxsize=1)
def _index_of(held: Broadcast, shortest: int) -> ItemIndex:
    """The index of some test items, built once in each Python worker."""
    return ItemIndex(held.value, shortest)


def _item_slices(benchmark: DataFrame, slice_chars: int) -> Iterator[Broadcast]:
    """The test items in slices of about ``slice_chars`` characters; an item is never cut."""
    items = benchmark.select("item_id", "text").where("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = max(1, -(-total // slice_chars))
    for number in range(slices):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == number)
        yield benchmark.sparkSession.sparkContext.broadcast([tuple(row) for row in part.collect()])


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    least_coverage: float = LEAST_COVERAGE,
    shortest: int = SHORTEST_TILE,
    slice_chars: int = SLICE_CHARS,
) -> DataFrame:
    """``doc_id, item_id, coverage, n_tiles``: test items that a document covers to ``least_coverage`` or more.

    Words are compared without case and punctuation; each character of a script without spaces counts as one. An item
    shorter than ``shortest`` words would turn up in running text by chance, so it is found only where it fills a whole
    line. Missing or empty texts on either side match nothing. Repeated rows give repeated results. The items are looked
    up from memory, in slices of about ``slice_chars`` characters, each with its own pass over the documents.
    """
    schema = f"doc_id bigint, item_id {benchmark.schema['item_id'].dataType.simpleString()}, coverage double, n_tiles int"
    result: DataFrame | None = None
    for held in _item_slices(benchmark, slice_chars):
        found = map_batches(documents, ["doc_id", "text"], schema, _search(held, least_coverage, shortest))
        result = found if result is None else result.unionByName(found)
    return result


def _search(held: Broadcast, least_coverage: float, shortest: int):
    def start():
        items = _index_of(held, shortest)

        def search(rows: dict[str, list]) -> dict[str, list]:
            found = [
                (doc_id, *leak)
                for doc_id, text in zip(rows["doc_id"], rows["text"])
                for leak in items.leaks(text, least_coverage)
            ]
            return {name: [row[i] for row in found] for i, name in enumerate(("doc_id", "item_id", "coverage", "n_tiles"))}

        return search

    return start


def remove_leaking_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    least_coverage: float = LEAST_COVERAGE,
    shortest: int = SHORTEST_TILE,
    slice_chars: int = SLICE_CHARS,
) -> DataFrame:
    """The documents that give no test item away, with their columns as they are.

    Each document is judged where it lies, so no text is exchanged. Every further slice of test items (see
    ``find_leaks``) reads the documents that the slices before it left.
    """

    def without_leaks(held: Broadcast):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = _index_of(held, shortest)
            for batch in batches:
                clean = [not items.leaks(text.as_py(), least_coverage) for text in batch.column("text")]
                yield batch.filter(pa.array(clean, pa.bool_()))

        return keep

    kept = documents
    for number, held in enumerate(_item_slices(benchmark, slice_chars)):
        kept = (stored(kept, "decontaminated") if number else kept).mapInArrow(without_leaks(held), documents.schema)
    return kept

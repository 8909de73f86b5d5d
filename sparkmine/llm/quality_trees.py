"""A quality score for documents from histogram gradient-boosted trees.

Documents are described by a few statistics. Labelled examples are cut into bins per statistic, and each tree is grown
level by level from histograms of gradients over those bins. The trees are complete and stored as arrays, so that
scoring walks all trees for many documents at once with array operations.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.tables import map_batches
from sparkmine.llm.token_rules import SYMBOLS, repeated_lines, repeated_words

#: Labelled documents that the trees are fitted on at most, about.
LABELLED_ROWS = 20_000
ACCEPT_FROM = 0.3

STATISTICS = (
    "log_words", "word_length", "symbol_share", "upper_share", "digit_share", "exclamation_share", "stop_share",
    "comma_share", "beyond_ascii_share", "distinct_share", "commonest_share", "repeated_share", "repeated_line_share",
    "words_per_line", "byte_entropy",
)


def document_statistics(text: str | None) -> list[float]:
    """The values of ``STATISTICS`` for a whole text; all zero without words."""
    text = text or ""
    data = text.encode("utf-8")
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size, n = len(data), len(words)
    upper, lower = int(counts[65:91].sum()), int(counts[97:123].sum())
    times = Counter(words)
    shares = counts[counts > 0] / size
    word_bytes = sum(map(len, words))
    return [
        float(np.log1p(n)),
        word_bytes / n,
        sum(int(counts[ord(c)]) for c in SYMBOLS) / word_bytes,
        upper / max(upper + lower, 1),
        int(counts[48:58].sum()) / word_bytes,
        int(counts[33]) / n,
        int(counts[46]) / n,
        int(counts[44]) / n,
        int(counts[128:].sum()) / word_bytes,
        len(times) / n**0.8,
        max(times.values()) / n,
        repeated_words(words) / n,
        repeated_lines(text) / (text.count("\n") + 1),
        n / (text.count("\n") + 1),
        float(-(shares * np.log2(shares)).sum()),
    ]


@dataclass(frozen=True)
class Trees:
    """Complete trees of one depth: splits by level order, then the values of the leaves."""

    base: float
    statistic: np.ndarray  # trees x inner nodes
    limit: np.ndarray  # trees x inner nodes; larger values go right
    value: np.ndarray  # trees x leaves

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the positive label for each row of statistics."""
        inner = self.statistic.shape[1]
        trees, places = np.arange(len(self.statistic)), np.arange(len(rows))[:, None]
        node = np.zeros((len(rows), len(trees)), np.int64)
        for _ in range((inner + 1).bit_length() - 1):
            node = 2 * node + 1 + (rows[places, self.statistic[trees, node]] > self.limit[trees, node])
        return 1 / (1 + np.exp(-(self.base + self.value[trees, node - inner].sum(axis=1))))


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15, penalty: float = 2.0
) -> Trees:
    """Fit boosted trees for the logistic loss; with one kind of label, or none, every score is near its share."""
    count, width = rows.shape
    share = (labels.sum() + 1) / (count + 2)
    base = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    statistic, limit = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    if not count:
        return Trees(base, statistic, limit, value)
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(edges[f], rows[:, f], "left") for f in range(width)], axis=1)
    cells = binned + np.arange(width) * bins
    margin = np.full(count, base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(count, np.int64)  # within its level
        for level in range(depth):
            nodes, first = 2**level, 2**level - 1
            where = (node[:, None] * (width * bins) + cells).ravel()
            shape = (nodes, width, bins)
            left_slope, left_curve = (
                np.bincount(where, np.repeat(w, width), nodes * width * bins).reshape(shape).cumsum(axis=2) for w in (slope, curve)
            )
            all_slope, all_curve = left_slope[:, :1, -1:], left_curve[:, :1, -1:]
            right_slope, right_curve = all_slope - left_slope, all_curve - left_curve
            gain = left_slope**2 / (left_curve + penalty) + right_slope**2 / (right_curve + penalty)
            gain -= all_slope**2 / (all_curve + penalty)
            gain[(left_curve < 1) | (right_curve < 1)] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            for place, cell in enumerate(best.tolist()):
                feature, cut = divmod(cell, bins)
                if gain[place, feature, cut] > 1e-9 and cut < len(edges[feature]):
                    statistic[tree, first + place], limit[tree, first + place] = feature, edges[feature][cut]
            at = first + node
            node = 2 * node + (rows[np.arange(count), statistic[tree, at]] > limit[tree, at])
        leaves = inner + 1
        value[tree] = rate * np.bincount(node, slope, leaves) / (np.bincount(node, curve, leaves) + penalty)
        margin += value[tree, node]
    return Trees(base, statistic, limit, value)


def learnable(doc_id: str = "doc_id") -> Column:
    """Whether a document may be learnt from: a fifth, by checksum of the id, is held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 != 0, F.lit(False))


def fit_quality(documents: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> Trees:
    """Fit the trees on about ``labelled_rows`` labelled documents, drawn by a hash of the id."""
    usable = labels.select("doc_id", F.col("quality").cast("double").alias("quality")).where(learnable() & F.col("quality").isNotNull())
    share = min(1.0, labelled_rows / max(usable.count(), 1))
    drawn = usable.where(F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1_000_000)) < int(share * 1_000_000))

    def start():
        def describe(rows: dict[str, list]) -> dict[str, list]:
            return {"quality": rows["quality"], "statistics": [document_statistics(text) for text in rows["text"]]}

        return describe

    examples = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    described = map_batches(examples, ["quality", "text"], "quality double, statistics array<double>", start).toPandas()
    # The order of the rows depends on the tasks; sums of floats should not.
    rows = np.array([[q, *s] for q, s in zip(described["quality"], described["statistics"])]).reshape(-1, 1 + len(STATISTICS))
    rows = rows[np.lexsort(rows.T)]
    return fit_trees(rows[:, 1:], rows[:, 0])


def score_quality(documents: DataFrame, trees: Trees) -> DataFrame:
    """``doc_id, score`` for every document; missing and empty texts are scored as texts without words."""

    def start():
        def score(rows: dict[str, list]) -> dict[str, list]:
            return {"doc_id": rows["doc_id"], "score": trees.score(np.array([document_statistics(t) for t in rows["text"]]))}

        return score

    return map_batches(documents, ["doc_id", "text"], "doc_id bigint, score double", start)

"""Quality rules from tokeniser fertility.

A public vocabulary splits ordinary text of a language into tokens of a steady length, with few single-byte
tokens and a varied choice of tokens. Text that strays far from its language's usual values (shouting, loops of
one phrase, symbol noise, broken encodings) is rejected. What is usual comes from all documents of a language: the
median, and the distance between the quartiles as the unit of straying. Short texts scatter more in token length and
have fewer different tokens, so both measures are compared with what is usual at a text's length.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.tables import WHITE_SPACE, beside_documents, map_batches, stored

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_MEASURES = (
    "doc_id bigint, lang string, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
    " n_repeat_words bigint, chars_per_token double, byte_share double, token_entropy double"
)
_NAMES = [field.split()[0] for field in _MEASURES.split(",")]


@dataclass(frozen=True)
class Bands:
    """How far a document may stray, in quartile distances from the median.

    ``low_reach`` holds for short tokens and low entropy together, ``fertility_reach`` for token length alone, both ways.
    """

    low_reach: float = 3.5
    steady_words: int = 400  # token length scatters more in texts with fewer words
    fertility_unit: float = 0.01  # least quartile distance, as a share of the median
    entropy_unit: float = 0.05  # least quartile distance, in bits
    fertility_reach: float = 8.0
    fertility_least: float = 0.15  # as a share of the median
    byte_share_above: float = 0.25


class PieceCounts:
    """Token statistics of documents, remembering how each word splits.

    Pieces of the vocabulary never span white space, so a text's tokens are those of its words. The memory is
    dropped when it holds ``max_tokens`` tokens, which bounds it without changing results.
    """

    def __init__(self, model: bytes, max_tokens: int = 2_000_000):
        import sentencepiece

        self._encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._max_tokens = max_tokens
        self._is_byte = np.array([self._encoder.is_byte(i) for i in range(self._encoder.get_piece_size())])
        self._forget()

    def _forget(self) -> None:
        self._index: dict[bytes, int] = {}
        self._tokens = np.empty(0, np.int32)
        self._ends = np.zeros(1, np.int64)

    def learn(self, words: Iterable[bytes]) -> None:
        """Split the words not met yet."""
        words = set(words)
        if len(self._tokens) > self._max_tokens:
            self._forget()
        new = [w for w in words if w not in self._index]
        if new:
            split = self._encoder.encode([w.decode("utf-8", "replace") for w in new], num_threads=1)
            self._index.update(zip(new, range(len(self._index), len(self._index) + len(new))))
            self._tokens = np.concatenate([self._tokens, np.fromiter(chain.from_iterable(split), np.int32)])
            ends = self._ends[-1] + np.cumsum(np.fromiter(map(len, split), np.int64, len(split)))
            self._ends = np.concatenate([self._ends, ends])

    def measure(self, words: list[bytes]) -> tuple[int, int, float]:
        """Tokens, byte tokens and the entropy of the token distribution in bits, for words learnt before."""
        rows = np.fromiter(map(self._index.__getitem__, words), np.int64, len(words))
        starts, lengths = self._ends[rows], self._ends[rows + 1] - self._ends[rows]
        total = int(lengths.sum())
        if not total:
            return 0, 0, 0.0
        places = np.arange(total) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
        tokens = np.sort(self._tokens[places])
        edges = np.flatnonzero(np.diff(tokens)) + 1
        counts = np.diff(np.concatenate([[0], edges, [total]]))
        entropy = np.log2(total) - float((counts * np.log2(counts)).sum()) / total
        return total, int(self._is_byte[tokens].sum()), entropy


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words inside a window of ``width`` words that the text has twice or more, first time included."""
    windows = len(words) - width + 1
    if windows < 2:
        return 0
    ids: dict[bytes, int] = {}
    numbers = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.uint64, len(words))
    distinct = np.uint64(len(ids))
    if len(ids) ** width < 2**64:
        keys = numbers[:windows].copy()
        for i in range(1, width):
            keys = keys * distinct + numbers[i : i + windows]
    else:  # texts of millions of different words: number the windows themselves
        seen: dict[tuple, int] = {}
        keys = np.fromiter(
            (seen.setdefault(t, len(seen)) for t in zip(*(words[i:] for i in range(width)))), np.uint64, windows
        )
    order = np.sort(keys)
    repeated = order[1:][order[1:] == order[:-1]]
    if not len(repeated):
        return 0
    starts = np.isin(keys, repeated)
    covered = np.zeros(len(words), bool)
    for i in range(width):
        covered[i : i + windows] |= starts
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def measure_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """Word, line and token statistics of every whole text; a missing text has no words."""
    with open(model_path, "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())

    def start():
        pieces = PieceCounts(model.value)

        def measure(rows: dict[str, list]) -> dict[str, list]:
            out: dict[str, list] = {name: [] for name in _NAMES}
            texts = [text or "" for text in rows["text"]]
            words_of = [text.encode("utf-8").split() for text in texts]
            pieces.learn(chain.from_iterable(words_of))
            for doc_id, lang, text, words in zip(rows["doc_id"], rows["lang"], texts, words_of):
                word_chars = len(text) - sum(map(text.count, WHITE_SPACE))
                tokens, byte_tokens, entropy = pieces.measure(words)
                values = (
                    doc_id, lang, len(words), word_chars, sum(map(text.count, SYMBOLS)), repeated_lines(text),
                    repeated_words(words), word_chars / max(tokens, 1), byte_tokens / max(tokens, 1), entropy,
                )
                for name, value in zip(_NAMES, values):
                    out[name].append(value)
            return out

        return measure

    return map_batches(documents, ["doc_id", "lang", "text"], _MEASURES, start)


def judge_documents(documents: DataFrame, model_path: str, bands: Bands = Bands()) -> DataFrame:
    """Statistics and a verdict for every document.

    ``base_failed`` marks texts under 50 words, or with more than half of their words in repeated windows of three
    words; missing and empty texts fail. ``kept`` is false for those, and for texts outside their language's bands.
    Documents without a language have bands of their own. Repeated rows are judged alike; an empty table gives an
    empty result.
    """
    measured = stored(measure_documents(documents, model_path), "token-measures")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)

    def quartiles(column: str):
        return F.percentile_approx(column, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000).alias(column)

    # Entropy grows with length, nearly in line with the falling inverse root of the number of words.
    shortness = 1 / F.sqrt(F.greatest("n_words", F.lit(1)))
    good = measured.where("not base_failed")
    slopes = good.groupBy(F.col("lang").alias("slope_lang")).agg(
        F.round(F.coalesce(F.nanvl(F.regr_slope("token_entropy", shortness), F.lit(0.0)), F.lit(0.0)), 6).alias("slope")
    )
    slopes = stored(slopes, "token-slopes")

    def levelled(table: DataFrame) -> DataFrame:
        with_slope = table.join(F.broadcast(slopes), F.col("lang").eqNullSafe(F.col("slope_lang")), "left")
        return with_slope.withColumn("level_entropy", F.col("token_entropy") - F.col("slope") * shortness)

    usual = levelled(good).groupBy(F.col("lang").alias("band_lang")).agg(
        quartiles("chars_per_token").alias("fertility"), quartiles("level_entropy").alias("entropy")
    )

    def strayed(column: str, usual_values: str, least_unit):
        values = F.col(usual_values)
        return (F.col(column) - values[1]) / F.greatest(values[2] - values[0], least_unit)

    middle = F.col("fertility")[1]
    scatter = F.sqrt(F.greatest(F.lit(1.0), bands.steady_words / F.greatest("n_words", F.lit(1))))
    fertility = strayed("chars_per_token", "fertility", bands.fertility_unit * middle) / scatter
    entropy = strayed("level_entropy", "entropy", F.lit(bands.entropy_unit))
    widest = F.greatest(bands.fertility_reach * (F.col("fertility")[2] - F.col("fertility")[0]), bands.fertility_least * middle)
    normal = (
        (F.least(fertility, F.lit(0.0)) + F.least(entropy, F.lit(0.0)) >= -bands.low_reach)
        & (F.abs(F.col("chars_per_token") - middle) <= widest)
        & (F.col("byte_share") <= bands.byte_share_above)
    )
    return levelled(measured).join(F.broadcast(usual), F.col("lang").eqNullSafe(F.col("band_lang")), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(normal, F.lit(True))).alias("kept"),
        "lang", "chars_per_token", "byte_share", "token_entropy",
    )


def keep_good_documents(documents: DataFrame, model_path: str, bands: Bands = Bands()) -> DataFrame:
    """The documents that pass, with their columns as they are. Rows without a ``doc_id`` stay."""
    rejected = stored(judge_documents(documents, model_path, bands).where("not kept").select("doc_id"), "token-rejected")
    return documents.join(beside_documents(rejected), "doc_id", "left_anti").select(*documents.columns)

"""Language identification with unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary. A word can be cut into pieces in many
ways; its probability is the sum over all of them, which a forward pass over its bytes computes. The piece probabilities
are fitted by expectation maximisation: the forward and backward sums tell how often each piece is expected in
the words of a language. A text belongs to the language that makes its words likeliest.
"""

from __future__ import annotations

import base64
import re
from collections import Counter
from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.llm.tables import map_batches, stored

#: Documents that each language is learnt from at most, about.
DOCUMENTS_PER_LANGUAGE = 1_500
#: Words of each language that the probabilities are fitted on, the commonest of those texts.
WORDS_PER_LANGUAGE = 50_000
#: Bytes in a machine word; pieces up to this length are looked up as numbers, longer ones by their bytes.
MACHINE_WORD = 8
#: Bytes after which a word without white space is cut, so that its probability stays a number.
LONGEST_WORD = 120

_LETTERS = re.compile(r"[^\W\d_]+")
#: Words cut at once, times languages; bounds the memory that the sums take.
_SUMS_AT_ONCE = 80_000
#: Factor per byte that keeps products of probabilities in range; the same for all languages.
_SCALE = 6.0


def read_pieces(path: str) -> list[bytes]:
    """Pieces of a rank file: one base64 piece and its rank on each line."""
    with open(path, "rb") as file:
        return [base64.b64decode(line.split()[0]) for line in file if line.strip()]


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters in lower case, each with the space before it."""
    found = _LETTERS.findall((text or "").lower())
    if not all(map(str.isalpha, found)):  # signs like ½ and ② count as word characters
        found = "".join(c if c.isalpha() else " " for c in " ".join(found)).split()
    words = [b" " + word.encode("utf-8") for word in found]
    if any(len(word) > LONGEST_WORD for word in words):
        words = [w[i : i + LONGEST_WORD] for w in words for i in range(0, len(w), LONGEST_WORD)]
    return words


class PieceIndex:
    """Finds every piece in some words, by piece length."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = pieces
        self._tables = []
        for length in range(1, MACHINE_WORD + 1):
            found = sorted((int.from_bytes(piece, "big"), number) for number, piece in enumerate(pieces) if len(piece) == length)
            keys, numbers = [key for key, _ in found], [number for _, number in found]
            self._tables.append((np.array(keys, np.uint64), np.array(numbers, np.int64)))
        self._long_tables = []
        for length in sorted({len(piece) for piece in pieces if len(piece) > MACHINE_WORD}):
            found = sorted((piece, number) for number, piece in enumerate(pieces) if len(piece) == length)
            keys, numbers = [key for key, _ in found], [number for _, number in found]
            self._long_tables.append((length, np.array(keys, f"S{length}"), np.array(numbers, np.int64)))
        begins = {int.from_bytes(piece[:MACHINE_WORD], "big") for piece in pieces if len(piece) > MACHINE_WORD}
        self._long_begins = np.array(sorted(begins), np.uint64)

    def edges(self, words: list[bytes]) -> np.ndarray:
        """Rows of word number, start, end and piece number."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer(b"".join(words), np.uint8)
        text = letters.astype(np.uint64)
        word = np.repeat(np.arange(len(words)), lengths)
        start = np.arange(len(text)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        windows, found = np.zeros(len(text), np.uint64), []
        for length, (keys, numbers) in enumerate(self._tables, 1):
            if len(text) < length:
                break
            windows = windows[: len(text) - length + 1] << np.uint64(8) | text[length - 1 :]
            if len(keys):
                at = np.minimum(np.searchsorted(keys, windows), len(keys) - 1)
                inside = start[: len(windows)] + length <= lengths[word[: len(windows)]]
                hits = np.flatnonzero(inside & (keys[at] == windows))
                found.append(np.stack([word[hits], start[hits], start[hits] + length, numbers[at[hits]]]))
        if len(text) > MACHINE_WORD and len(self._long_begins):
            at = np.minimum(np.searchsorted(self._long_begins, windows), len(self._long_begins) - 1)
            places = np.flatnonzero(self._long_begins[at] == windows)
            for length, keys, numbers in self._long_tables:
                places = places[start[places] + length <= lengths[word[places]]]
                if not len(places):
                    break
                parts = np.ascontiguousarray(letters[places[:, None] + np.arange(length)]).view(f"S{length}").ravel()
                at = np.minimum(np.searchsorted(keys, parts), len(keys) - 1)
                same = keys[at] == parts
                hits = places[same]
                found.append(np.stack([word[hits], start[hits], start[hits] + length, numbers[at[same]]]))
        return np.concatenate(found, axis=1) if found else np.empty((4, 0), np.int64)


class Lattice:
    """All ways to cut some words into pieces, as edges between byte places."""

    def __init__(self, words: list[bytes], pieces: PieceIndex):
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.word, self.start, self.end, self.piece = pieces.edges(words).astype(np.int32)

    def _sums(self, chances: np.ndarray, source: np.ndarray, target: np.ndarray, first: np.ndarray, order: Iterable[int]) -> np.ndarray:
        """Sum over all paths from ``first`` to every place of every word, for each language."""
        width = int(self.lengths.max(initial=0)) + 1
        sums = np.zeros((len(self.lengths), width, chances.shape[1]))
        sums[np.arange(len(self.lengths)), first] = 1.0
        by_target = np.lexsort((self.word, target))
        places = np.searchsorted(target[by_target], np.arange(width + 1))
        for place in order:
            edges = by_target[places[place] : places[place + 1]]
            if len(edges):
                words = self.word[edges]
                paths = sums[words, source[edges]] * chances[self.piece[edges]]
                begins = np.flatnonzero(np.diff(words, prepend=-1))
                sums[words[begins], place] += np.add.reduceat(paths, begins)
        return sums

    def forward(self, chances: np.ndarray) -> np.ndarray:
        width = int(self.lengths.max(initial=0)) + 1
        return self._sums(chances, self.start, self.end, np.zeros(len(self.lengths), np.int64), range(1, width))

    def backward(self, chances: np.ndarray) -> np.ndarray:
        width = int(self.lengths.max(initial=0)) + 1
        return self._sums(chances, self.end, self.start, self.lengths, range(width - 2, -1, -1))

    def likelihoods(self, chances: np.ndarray) -> np.ndarray:
        """Scaled probability of every word in every language."""
        return self.forward(chances)[np.arange(len(self.lengths)), self.lengths]

    def expected_pieces(self, chances: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece is expected in words that occur ``times`` (words x languages)."""
        forward, backward = self.forward(chances), self.backward(chances)
        whole = forward[np.arange(len(self.lengths)), self.lengths]
        paths = forward[self.word, self.start] * chances[self.piece] * backward[self.word, self.end]
        paths *= (times / np.maximum(whole, 1e-300))[self.word]
        return np.stack([np.bincount(self.piece, column, len(chances)) for column in paths.T], axis=1)


def words_at_once(languages: int) -> int:
    """How many words share one array of sums."""
    return max(1, _SUMS_AT_ONCE // max(1, languages))


def _scaled(chances: np.ndarray, pieces: list[bytes]) -> np.ndarray:
    return chances * (_SCALE ** np.fromiter(map(len, pieces), float, len(pieces)))[:, None]


def fit_chances(words: list[bytes], times: np.ndarray, pieces: list[bytes], rounds: int = 4) -> np.ndarray:
    """Scaled piece probabilities (pieces x languages) from words and how often each language has them."""
    if not times.size:
        return np.zeros((len(pieces), times.shape[1]))
    index = PieceIndex(pieces)
    by_length = np.argsort([len(word) for word in words], kind="stable")  # words of like length share an array
    lattices, step = [], words_at_once(times.shape[1])
    for first in range(0, len(words), step):
        part = by_length[first : first + step]
        lattices.append((Lattice([words[i] for i in part], index), part))
    languages = times.shape[1]
    chances = np.full((len(pieces), languages), 1 / len(pieces))
    for _ in range(rounds):
        scaled = _scaled(chances, pieces)
        expected = sum((lattice.expected_pieces(scaled, times[part]) for lattice, part in lattices), np.zeros_like(chances))
        # Pieces that a language has not shown are as likely as in all languages together, with little weight.
        overall = (expected / np.maximum(expected.sum(axis=0), 1)).mean(axis=1, keepdims=True) + 0.1 / len(pieces)
        expected += 50 * overall
        chances = expected / expected.sum(axis=0)
    return _scaled(chances, pieces)


def learnable(doc_id: str = "doc_id") -> Column:
    """Whether a document may be learnt from: a third, by checksum of the id, is held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 != 1, F.lit(False))


class LanguageModel:
    """Piece probabilities of some languages, with the word probabilities met so far."""

    def __init__(self, languages: list[str], pieces: list[bytes], chances: np.ndarray):
        self.languages, self.pieces, self.chances = languages, pieces, chances
        self._pieces = PieceIndex(pieces)
        self.forget()

    def forget(self) -> None:
        self._index: dict[bytes, int] = {}
        self._logs = np.empty((0, len(self.languages)))

    def identify(self, texts: list[str | None], words_kept: int = 400_000) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its share of the probability; ``und`` without letters."""
        words = [words_of(text) for text in texts]
        if len(self._index) > words_kept:
            self.forget()
        new = sorted({w for of_text in words for w in of_text if w not in self._index}, key=len)
        step = words_at_once(len(self.languages))
        for first in range(0, len(new), step):
            part = new[first : first + step]
            logs = np.log(np.maximum(Lattice(part, self._pieces).likelihoods(self.chances), 1e-300))
            self._index.update(zip(part, range(len(self._logs), len(self._logs) + len(part))))
            self._logs = np.concatenate([self._logs, logs])
        found, scores = [], []
        for of_text in words:
            if not of_text or not self.languages:
                found.append("und")
                scores.append(0.0)
                continue
            total = self._logs[np.fromiter(map(self._index.__getitem__, of_text), np.int64, len(of_text))].sum(axis=0)
            best = int(total.argmax())
            found.append(self.languages[best])
            scores.append(float(1 / np.exp(total - total[best]).sum()))
        return found, scores


def fit_languages(
    documents: DataFrame,
    piece_file: str,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    words_per_language: int = WORDS_PER_LANGUAGE,
) -> LanguageModel:
    """Learn every language of ``documents(text, lang)`` from about ``documents_per_language`` texts each.

    Each language keeps its own ``words_per_language`` commonest words, however large the others are. Words that are
    equally common are drawn by hash, so that no script goes first.
    """
    known = documents.where(learnable() & F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    shares = known.groupBy("lang").agg((F.lit(float(documents_per_language)) / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("doc_id", F.lit(23)), F.lit(1_000_000)) / 1_000_000
    drawn = known.join(F.broadcast(stored(shares, "language-shares")), "lang").where(place < F.col("share"))

    def start():
        def count(rows: dict[str, list]) -> dict[str, list]:
            times: Counter = Counter()
            for text, lang in zip(rows["text"], rows["lang"]):
                times.update((lang, word) for word in words_of(text))
            return {"lang": [k[0] for k in times], "word": [k[1] for k in times], "times": list(times.values())}

        return count

    counted = map_batches(drawn, ["text", "lang"], "lang string, word binary, times bigint", start)
    counted = counted.groupBy("lang", "word").agg(F.sum("times").alias("times"))
    commonest = Window.partitionBy("lang").orderBy(F.desc("times"), F.xxhash64("word"), "word")
    counted = counted.withColumn("place", F.row_number().over(commonest)).where(F.col("place") <= words_per_language)
    counted = counted.drop("place").toPandas()
    languages = sorted(set(counted["lang"]))
    words = sorted(map(bytes, set(counted["word"])))
    row, column = {w: i for i, w in enumerate(words)}, {name: i for i, name in enumerate(languages)}
    times = np.zeros((len(words), len(languages)), np.float32)
    for lang, word, n in zip(counted["lang"], counted["word"], counted["times"]):
        times[row[bytes(word)], column[lang]] = n
    pieces = read_pieces(piece_file)
    return LanguageModel(languages, pieces, fit_chances(words, times, pieces))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document; ``und`` with score 0 for texts without a letter."""
    held = documents.sparkSession.sparkContext.broadcast((model.languages, model.pieces, model.chances))

    def start():
        own = LanguageModel(*held.value)

        def identify(rows: dict[str, list]) -> dict[str, list]:
            languages, scores = own.identify(rows["text"])
            return {"doc_id": rows["doc_id"], "lang_pred": languages, "score": scores}

        return identify

    return map_batches(documents, ["doc_id", "text"], "doc_id bigint, lang_pred string, score double", start)

from __future__ import annotations

import random

import numpy as np
import pytest

from sparkmine.llm.jobs import document_languages, vocabulary_file
from sparkmine.llm.language_pieces import Lattice, PieceIndex, fit_languages, identify_languages, read_pieces, words_of

PIECES = [b"a", b"b", b"c", b"ab", b"bc", b"abc", b"aa"]


def all_cuts(word: bytes):
    if not word:
        yield []
    for piece in PIECES:
        if word.startswith(piece):
            for rest in all_cuts(word[len(piece) :]):
                yield [piece, *rest]


def test_forward_and_expected_counts_equal_all_segmentations():
    rng = np.random.default_rng(1)
    chances = rng.random((len(PIECES), 2))
    words = [b"abcabc", b"a", b"aaab", b"cba", b"bcbcbcaa"]
    times = rng.integers(1, 5, (len(words), 2)).astype(float)
    lattice = Lattice(words, PieceIndex(PIECES))
    likelihoods, expected = lattice.likelihoods(chances), lattice.expected_pieces(chances, times)
    plain = np.zeros_like(expected)
    for row, word in enumerate(words):
        cuts = [[PIECES.index(p) for p in cut] for cut in all_cuts(word)]
        weights = np.array([chances[cut].prod(axis=0) for cut in cuts])
        assert likelihoods[row] == pytest.approx(weights.sum(axis=0))
        for cut, weight in zip(cuts, weights / weights.sum(axis=0)):
            for piece in cut:
                plain[piece] += weight * times[row]
    assert expected == pytest.approx(plain)


def test_pieces_of_any_length_are_found():
    pieces = read_pieces(vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    longest = max(len(piece) for piece in pieces)
    assert longest > 8
    words = words_of("Internationale Zusammenarbeit, information government развития of 12 governments") + [b" government"]
    word, start, end, piece = PieceIndex(pieces).edges(words)
    numbers = {p: i for i, p in enumerate(pieces)}
    plain = {
        (w, a, b, numbers[text[a:b]])
        for w, text in enumerate(words)
        for a in range(len(text))
        for b in range(a + 1, min(len(text), a + longest) + 1)
        if text[a:b] in numbers
    }
    assert set(zip(word.tolist(), start.tolist(), end.tolist(), piece.tolist())) == plain
    assert len(word) == len(plain) and any(b - a > 8 for _, a, b, _ in plain)


def test_held_out_languages(spark, data_root):
    folder = str(data_root / "sf0.01")
    found = document_languages(spark, folder)
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    held_out = found.where("held_out").join(known, "doc_id").where("lang is not null").toPandas()
    assert (held_out["lang_pred"] == held_out["lang"]).mean() > 0.97


def test_odd_rows(documents):
    rng = random.Random(2)
    one, two = "der die und nicht mit auf".split(), "le la et pas avec sur".split()
    rows = [(i, " ".join(rng.choices((one, two)[i % 2], k=30)), ("de", "fr")[i % 2], "web") for i in range(60)]
    rows += [(100, None), (101, ""), (102, "12 + 3!"), (104, "½ ² ① Ⅷ"), (103, "und " * 50_000, None, None), (103, "la", None, None), (None, "x" * 5_000)]
    table = documents(rows, extra=True)
    model = fit_languages(table, vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    found = [(r["doc_id"], r["lang_pred"], r["score"]) for r in identify_languages(table, model).collect()]
    assert len(found) == len(rows) and all(0 <= score <= 1 for _, _, score in found)
    by_id = {i: lang for i, lang, _ in found}
    assert all(by_id[i] == ("de", "fr")[i % 2] for i in range(60))
    assert {by_id[i] for i in (100, 101, 102, 104)} == {"und"}
    assert ("de", "fr") == tuple(lang for _, lang, _ in sorted(f for f in found if f[0] == 103))
    nothing = fit_languages(documents([]), vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    assert {r["lang_pred"] for r in identify_languages(table, nothing).collect()} == {"und"}
    assert identify_languages(documents([]), model).count() == 0
    assert b"".join(words_of("x" * 500)) == b" " + b"x" * 500


def test_small_languages_keep_their_words_beside_large_ones(documents):
    # Made-up words: two languages with many texts, one with few, in a script that sorts last.
    rng = random.Random(5)
    letters = {"aa": "abcdefg", "bb": "mnopqrs", "cc": "абвгдеж"}

    def text(lang):
        return " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(40))

    rows = [(i, text(lang), lang, "web") for i, lang in enumerate(["aa", "bb"] * 60 + ["cc"] * 6)]
    model = fit_languages(documents(rows), vocabulary_file("byte_bpe_multi_50k.tiktoken"), words_per_language=100)
    assert model.languages == ["aa", "bb", "cc"]
    assert model.identify([text(lang) for lang in letters])[0] == list(letters)

from __future__ import annotations

import random

import pytest
import sentencepiece

from sparkmine.llm import token_counts
from sparkmine.llm.jobs import vocabulary_file

MODEL = vocabulary_file("piece_bpe_32k.model")


def odd_texts() -> list[str]:
    """Made-up texts with the characters that tokenisers treat in their own way."""
    rng = random.Random(11)
    bits = ["word", "Wörter", " ", "  ", "   ", "\n", "\n\n", "\t", "\r\n", "12", "3.5", "▁", "<s>", "</s>", "<unk>", "<0x0A>"]
    bits += ["漢字", "かな", "😀", "​", "\x00", "é", "é", "ﬁ", "½", "'s", "...", "####", "http://a.b/c?d=e", " ", "ا ب"]
    texts = ["".join(rng.choices(bits, k=rng.randint(1, 40))) for _ in range(400)]
    return texts + ["", " ", "\n", "▁", "a" * 5000, "ab " * 3000, " lead", "trail "]


@pytest.mark.parametrize("common", [0, 20, 100_000])
def test_counts_equal_the_tokeniser(documents, common, monkeypatch):
    monkeypatch.setattr(token_counts, "TEXT_PER_STEP", 3000)
    texts = odd_texts()
    rows = [(i, text) for i, text in enumerate(texts)] + [(9999, None), (None, "no id"), (7, texts[7])]
    found = token_counts.count_tokens(documents(rows, extra=True).repartition(3), MODEL, common=common).collect()
    encoder = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    expected = [(i or -1, len((text or "").encode()), len(encoder.encode(text or ""))) for i, text in rows]
    assert sorted((r["doc_id"] or -1, r["n_bytes"], r["n_tokens"]) for r in found) == sorted(expected)


def test_no_documents(documents):
    assert token_counts.count_tokens(documents([]), MODEL).count() == 0

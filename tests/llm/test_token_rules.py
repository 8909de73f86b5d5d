from __future__ import annotations

import os
import random
from collections import Counter

import sentencepiece

from sparkmine.llm.jobs import vocabulary_file
from sparkmine.llm.token_rules import judge_documents, keep_good_documents, repeated_words

MODEL = vocabulary_file("piece_bpe_32k.model")


def plain_repeated_words(words: list) -> int:
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    return len({i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)})


def test_repeated_words_equal_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        words = [bytes([rng.randint(97, 97 + rng.choice((1, 3, 20)))]) for _ in range(rng.randint(0, 60))]
        assert repeated_words(words) == plain_repeated_words(words)


def test_measures_and_verdicts(documents):
    rng = random.Random(7)
    common = "the house stands near a river and people walk along its banks every morning before work begins".split()
    prose = [" ".join(rng.choices(common, k=120)) for _ in range(40)]
    rows = [(i, t) for i, t in enumerate(prose)]
    loop = " ".join(f"{a} {b}" for a in "xyz" for b in "pqrst") + " "
    rows += [
        (100, None), (101, ""), (102, "few words only"),
        (103, "again and again " * 40),
        (104, "\n".join(["same line here"] * 3 + ["", " "])),
        (105, "".join(chr(0x1400 + rng.randint(0, 600)) + rng.choice(("", " ")) for _ in range(400))),
        (106, prose[0], None, None), (106, prose[0], None, None),
        (107, "#a* $% & |<>é\x0bz"),
        (None, loop * 3),
    ]
    judged = {r["doc_id"]: r for r in judge_documents(documents(rows, extra=True), MODEL).collect()}
    assert all(judged[i]["kept"] for i in range(40))
    assert not any(judged[i]["kept"] for i in (100, 101, 102, 103, 104, 105))
    assert judged[100]["n_words"] == 0 and judged[103]["base_failed"] and not judged[105]["base_failed"]
    assert judged[104]["n_dup_lines"] == 2
    assert (judged[107]["n_words"], judged[107]["word_chars"], judged[107]["n_symbols"]) == (5, 11, 8)
    encoder = sentencepiece.SentencePieceProcessor(model_file=os.fspath(MODEL))
    tokens = [t for w in prose[3].split() for t in encoder.encode(w)]
    assert judged[3]["chars_per_token"] == len(prose[3].replace(" ", "")) / len(tokens)

    table = documents(rows, extra=True)
    kept = keep_good_documents(table, MODEL)
    assert kept.columns == table.columns
    assert set(range(40)) <= {r["doc_id"] for r in kept.collect()}
    assert judge_documents(documents([]), MODEL).count() == 0


def test_symbol_noise_and_fragments_are_rejected(spark, sf001):
    texts, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    judged = judge_documents(texts, MODEL).where("not base_failed").join(labels.dropDuplicates(["doc_id"]), "doc_id").toPandas()
    kept = judged.groupby("quality")["kept"].mean()
    assert kept[0] < 0.2 and kept[1] > 0.98

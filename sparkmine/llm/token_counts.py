"""Count the tokens of every document without tokenising every document.

A vocabulary's pieces never reach from one word into the next, nor across characters that only occur alone. Texts are
cut there into pre-tokens, whose token counts add up to those of the whole text. Each distinct pre-token of the corpus is
tokenised once. The commonest ones are then sent to all executors and added up where the texts are; the others
are joined by an exchange, in which no pre-token is common enough to make one task slow.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkmine.llm.tables import arrow_schema_of, stored, to_batch

#: Pre-tokens sent to all executors, of a few bytes each.
COMMON = 100_000
#: Longer pre-tokens are compared by a digest.
LONGEST_KEY = 64
#: Pre-tokens a task counts before it passes them on.
MOST_COUNTED = 500_000
#: Characters of text cut up at a time.
TEXT_PER_STEP = 4_000_000

_SPACE = "▁"  # how pieces write a space


class PreTokens:
    """Cuts texts for one vocabulary, and counts the tokens of what it cuts."""

    def __init__(self, model: bytes):
        import sentencepiece

        self._encoder = encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        kinds = encoder.is_byte, encoder.is_control, encoder.is_unknown, encoder.is_unused
        numbers = (i for i in range(encoder.get_piece_size()) if not any(kind(i) for kind in kinds))
        pieces = [encoder.id_to_piece(i) for i in numbers]
        joined = set(chain.from_iterable(p for p in pieces if len(p) > 1))
        if "\n" in joined or any(_SPACE in p.lstrip(_SPACE) for p in pieces):
            raise ValueError("pieces of this vocabulary reach across words or lines")
        alone = {"\n", *map(chr, range(128)), *(p for p in pieces if len(p) == 1)} - joined - {" ", _SPACE}
        single, space = re.escape("".join(sorted(alone))), f" {_SPACE}"
        self._pattern = re.compile(f"[{space}]+[^{space}{single}]*|[^{space}{single}]+|[{single}]")

    def cut(self, text: str) -> list[str]:
        """The pre-tokens of a text; the tokeniser puts a space before every text that is not empty."""
        return self._pattern.findall(f" {text}") if text else []

    def count(self, pre_tokens: list[str]) -> list[int]:
        """Tokens of each pre-token. A line break before it keeps the tokeniser from adding a space to it."""
        extra = len(self._encoder.encode("\n"))
        return [len(ids) - extra for ids in self._encoder.encode([f"\n{p}" for p in pre_tokens], num_threads=1)]


def _key(pre_token: str) -> str:
    if len(pre_token) <= LONGEST_KEY:
        return pre_token
    return "\n\n" + hashlib.blake2b(pre_token.encode(), digest_size=16).hexdigest()  # no pre-token starts like this


def _steps(texts: list[str | None]) -> Iterator[list[str]]:
    """Whole texts in groups of a few million characters."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= TEXT_PER_STEP:
            yield group
            group, size = [], 0
    yield group


def distinct_pre_tokens(documents: DataFrame, model: bytes) -> DataFrame:
    """``key, tokens, times`` for every distinct pre-token of the corpus."""
    vocabulary = documents.sparkSession.sparkContext.broadcast(model)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter, times = PreTokens(vocabulary.value), Counter()

        def counted() -> pa.RecordBatch:
            columns = {"key": list(map(_key, times)), "pre_token": list(times), "times": list(times.values())}
            times.clear()
            return to_batch(columns, arrow_tallied)

        for batch in batches:
            for texts in _steps(batch["text"].to_pylist()):
                for text in texts:
                    times.update(cutter.cut(text))
                if len(times) >= MOST_COUNTED:
                    yield counted()
        yield counted()

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = PreTokens(vocabulary.value)
        for batch in batches:
            tokens = cutter.count(batch["pre_token"].to_pylist())
            yield to_batch({"key": batch["key"], "tokens": tokens, "times": batch["times"]}, arrow_known)

    tallied, known = "key string, pre_token string, times bigint", "key string, tokens bigint, times bigint"
    arrow_tallied, arrow_known = arrow_schema_of(tallied), arrow_schema_of(known)
    distinct = documents.select("text").mapInArrow(tally, tallied).groupBy("key")
    return distinct.agg(F.first("pre_token").alias("pre_token"), F.sum("times").alias("times")).mapInArrow(tokenise, known)


def count_tokens(documents: DataFrame, model_path: str, common: int = COMMON) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``documents(doc_id, text)``.

    Counts equal those of the tokeniser on whole texts, without tokens that mark the beginning or end. Missing and empty
    texts have none. Repeated rows and rows without a ``doc_id`` are counted by themselves; an empty table gives an
    empty result.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    context = documents.sparkSession.sparkContext
    known = stored(distinct_pre_tokens(documents, model), "pre-tokens")
    commonest = known.orderBy(F.desc("times"), "key").limit(common).select("key", "tokens").toArrow()
    lookup = context.broadcast(dict(zip(commonest["key"].to_pylist(), commonest["tokens"].to_pylist())))
    vocabulary = context.broadcast(model)

    def add_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter, tokens_of = PreTokens(vocabulary.value), lookup.value
        for batch in batches:
            done = 0
            for texts in _steps(batch["text"].to_pylist()):
                tokens, others = [], []
                for text in texts:
                    total, rest = 0, Counter()
                    for pre_token, times in Counter(cutter.cut(text)).items():
                        key = _key(pre_token)
                        if key in tokens_of:
                            total += times * tokens_of[key]
                        else:
                            rest[key] = times
                    tokens.append(total)
                    others.append(list(rest.items()))
                own = batch.slice(done, len(texts))
                done += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [own["doc_id"], own["n_bytes"], pa.array(tokens, pa.int64()), pa.array(others, pa.map_(pa.string(), pa.int64()))],
                    names=added.names,
                )

    texts = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "text")
    added = StructType(texts.schema.fields[:2] + StructType.fromDDL("tokens bigint, others map<string,bigint>").fields)
    # Row numbers are read from the stored table, so they stay the same when a task runs again.
    numbered = texts.mapInArrow(add_common, added).withColumn("row", F.monotonically_increasing_id())
    counted = stored(numbered, "common-tokens")
    rare = (
        counted.select("row", F.explode("others").alias("key", "n"))
        .join(known.select("key", F.col("tokens").alias("each")), "key")
        .groupBy("row")
        .agg(F.sum(F.col("n") * F.col("each")).alias("rare_tokens"))
    )
    n_tokens = F.col("tokens") + F.coalesce("rare_tokens", F.lit(0))
    return counted.join(rare, "row", "left").select("doc_id", "n_bytes", n_tokens.alias("n_tokens"))

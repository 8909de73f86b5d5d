"""Personal data by patterns of form, extended by patterns of context.

Addresses, numbers and network addresses in their usual forms are found by rule. They then serve as seeds: the words
before them make up lexical patterns, and other things of a looser form that follow the same words are candidates. Patterns
and instances form a graph. A pattern is as trustworthy as the instances it introduces, an instance as the patterns that
introduce it, and Spark works this out in a few rounds over the whole corpus. Candidates behind trusted patterns are
reported as well, as ``someone (at) example.org`` after words that usually introduce an e-mail address.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.tables import map_batches, stored

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
#: A pattern needs so many different trusted instances, and so high a score, to add spans.
LEAST_INSTANCES = 4
LEAST_SCORE = 0.8

# Forms that can begin anywhere in a run of digits or letters look behind themselves, so that a long run is read once.
_FORMS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_LOOSE_FORMS = {
    "email": re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:@|[(\[]at[)\]]) ?[A-Za-z0-9-]+(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]+)*"),
    "ip": re.compile(r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}:){3,7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])"),
    "card": re.compile(r"(?<![0-9A-Za-z])[0-9](?:[\x20.-]?[0-9]){12,18}(?![0-9A-Za-z])"),
    "phone": re.compile(r"(?<![0-9A-Za-z.])[0-9(](?:[\x20().-]{0,2}[0-9]){6,14}(?![0-9A-Za-z])"),
}
_EMAIL_LETTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _accepted(kind: str, match: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match.split("."))
    digits = re.sub("[^0-9]", "", match)
    if kind == "card":
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def _emails(text: str) -> list[tuple[int, int]]:
    """Matches of the e-mail form, tried only around each ``@``: long texts without one cost nothing."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _EMAIL_LETTERS:
            start -= 1
        match = _FORMS["email"].match(text, start) if start < at else None
        if match:
            found.append(match.span())
            done = match.end()
        at = text.find("@", max(at + 1, done))
    return found


def seed_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of everything in its usual form, by kind and place, in code points."""
    spans = [("email", *span) for span in _emails(text)]
    for kind in KINDS[1:]:
        if kind != "phone" or "+" in text:
            spans += [(kind, *m.span()) for m in _FORMS[kind].finditer(text) if _accepted(kind, m[0])]
    return spans


def loose_spans(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Candidates of looser forms that touch no span in ``taken``."""
    spans = []
    for kind, form in _LOOSE_FORMS.items():
        if kind == "email" and "@" not in text and "at)" not in text and "at]" not in text:
            continue
        if kind == "ip" and ":" not in text:
            continue
        spans += [(kind, *m.span()) for m in form.finditer(text)]
    blocks: list[list[int]] = []
    for _, start, end in sorted(taken, key=lambda s: s[1]):
        if blocks and start < blocks[-1][1]:
            blocks[-1][1] = max(end, blocks[-1][1])
        else:
            blocks.append([start, end])
    starts = [start for start, _ in blocks]

    def is_free(span: tuple[str, int, int]) -> bool:
        before = bisect_left(starts, span[2])  # blocks that start before the candidate ends
        return before == 0 or blocks[before - 1][1] <= span[1]

    return [span for span in spans if is_free(span)]


def words_before(text: str, start: int, count: int = 2) -> str:
    """The lexical pattern of a place: the last words before it on its line, without case and punctuation."""
    line = text[max(0, start - 80) : start].rpartition("\n")[2]
    return " ".join(re.findall(r"[^\W\d_]+", line.lower())[-count:])


def _joined(spans: list[tuple[str, int, int]]) -> str:
    ordered = sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ordered)


_MENTION = "struct<kind:string,start:int,end:int,pattern:string,instance:string,seed:boolean>"


def scan_documents(documents: DataFrame) -> DataFrame:
    """``doc_id, body, mentions`` for every document: seeds and candidates with the words before them."""

    def start():
        def scan(rows: dict[str, list]) -> dict[str, list]:
            mentions = []
            for text in rows["text"]:
                text = text or ""
                seeds = seed_spans(text)
                found = [(span, True) for span in seeds] + [(span, False) for span in loose_spans(text, seeds)]
                mentions.append(
                    [
                        {
                            "kind": kind, "start": a, "end": b, "seed": seed, "pattern": words_before(text, a),
                            "instance": re.sub(r"[^0-9a-z@]", "", text[a:b].lower()),
                        }
                        for (kind, a, b), seed in found
                    ]
                )
            return {"doc_id": rows["doc_id"], "body": rows["body"], "mentions": mentions}

        return scan

    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("body"))
    return map_batches(texts, ["doc_id", "text", "body"], f"doc_id bigint, body bigint, mentions array<{_MENTION}>", start)


def trusted_patterns(
    mentions: DataFrame, rounds: int = ROUNDS, least_instances: int = LEAST_INSTANCES, least_score: float = LEAST_SCORE
) -> DataFrame:
    """``kind, pattern, score`` of the patterns that may add spans, from ``mentions(kind, pattern, instance, seed)``.

    What a trusted pattern introduces is trusted as well, and supports further patterns in the next round.
    Edges are counted once per pattern and instance, so that a text copied many times has no more say than one.
    """
    edges = stored(
        mentions.where("pattern <> ''").groupBy("kind", "pattern", "instance").agg(F.max("seed").alias("seed")), "pattern-graph"
    )
    known = edges.withColumn("trust", F.col("seed").cast("double"))
    for number in range(rounds):
        patterns = known.groupBy("kind", "pattern").agg(
            F.avg("trust").alias("score"), F.count_if(F.col("trust") >= least_score).alias("instances")
        )
        is_trusted = (F.col("instances") >= least_instances) & (F.col("score") >= least_score)
        if number == rounds - 1:
            break
        instances = edges.join(patterns, ["kind", "pattern"]).groupBy("kind", "instance").agg(
            F.greatest(F.max(F.col("seed").cast("double")), F.avg("score"), F.max(F.when(is_trusted, F.col("score")))).alias("trust")
        )
        known = stored(edges.join(instances, ["kind", "instance"]), "pattern-graph")
    return patterns.where(is_trusted).select("kind", "pattern", "score")


def find_private_data(documents: DataFrame, **options) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans`` for every document.

    The counts and the checksum cover what has its usual form; ``spans`` lists these and what trusted patterns add, as
    ``kind:start:end`` in code points. A missing text is empty. Repeated rows give repeated results.
    """
    scanned = stored(scan_documents(documents), "private-data")
    mentions = scanned.select("doc_id", "body", F.explode("mentions").alias("m")).select("doc_id", "body", "m.*")
    trusted = trusted_patterns(mentions, **options)
    added = (
        mentions.where("not seed")
        .join(trusted, ["kind", "pattern"])
        .groupBy(F.col("doc_id").alias("in_doc"), F.col("body").alias("in_body"))
        .agg(F.collect_set(F.struct("kind", "start", "end")).alias("added"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("in_doc")) & F.col("body").eqNullSafe(F.col("in_body"))
    schema = "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"

    def start():
        def report(rows: dict[str, list]) -> dict[str, list]:
            out: dict[str, list] = {name: [] for name in ("n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")}
            for found, more in zip(rows["mentions"], rows["added"]):
                base = [(m["kind"], m["start"], m["end"]) for m in found if m["seed"]]
                for kind in KINDS:
                    out[f"n_{kind}"].append(sum(s[0] == kind for s in base))
                out["base_sha256"].append(hashlib.sha256(_joined(base).encode()).hexdigest())
                out["spans"].append(_joined(base + [(m["kind"], m["start"], m["end"]) for m in more or []]))
            return {"doc_id": rows["doc_id"], **out}

        return report

    return map_batches(scanned.join(added, same, "left"), ["doc_id", "mentions", "added"], schema, start)

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest

from sparkmine.llm.private_data import find_private_data, loose_spans, seed_spans

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    spans = []
    for kind, form in FORMS.items():
        for m in re.finditer(form, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
            if (
                kind == "email"
                or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                or kind == "card" and 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
                or kind == "phone" and 8 <= len(digits) <= 15
            ):
                spans.append((kind, *m.span()))
    return spans


def test_usual_forms_equal_plain_search():
    rng = random.Random(1)
    parts = ["a@b.c", "@", "x.y-z@q", ".com", "1.2.3.4", "300.1.1.1", ".", "4111 1111 1111 1111", "4111111111111112", "+1 (988) 555-2485"]
    parts += ["+", " ", "-", "7", "é", "\n", "00012.1.1.1", "a@b@c.d.e", "@@a.b", "5.6.7.8.9"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        assert seed_spans(text) == plain_spans(text), text


def test_contexts_of_known_addresses_find_unusual_ones(documents):
    # Made-up people and addresses.
    rows = [(i, f"For questions please write to user{i}@example.org or call us.") for i in range(12)]
    rows += [
        (50, "Please write to jane (at) example (dot) org today."),
        (51, "We met jane (at) example in town."),
        (52, None), (53, ""), (None, "write to z@example.org"), (54, "é" * 100_000 + " 10.0.0.1"),
        (55, "same 10.0.0.1"), (55, "same 10.0.0.1"),
    ]
    found = find_private_data(documents(rows, extra=True)).collect()
    assert len(found) == len(rows)
    by_id = {r["doc_id"]: r for r in found}
    assert by_id[50]["spans"] == "email:16:43" and by_id[50]["n_email"] == 0
    assert by_id[51]["spans"] == "" and by_id[51]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert by_id[3]["spans"] == "email:30:47" and by_id[3]["n_email"] == 1
    assert by_id[54]["spans"] == "ip:100001:100009"
    assert by_id[54]["base_sha256"] == hashlib.sha256(b"ip:100001:100009").hexdigest()
    assert find_private_data(documents([])).count() == 0


@pytest.mark.parametrize("text", [
    "a@b.org " + "x" * 1_000_000, "a@b.org " + "7" * 1_000_000, "10.0.0.1, a@b.org\n" * 100_000, "1." * 500_000, "jane (at) b " * 80_000 + "+1",
], ids=["letters", "digits", "log", "dotted", "unusual"])
def test_long_texts_take_seconds(text):
    begun = time.monotonic()
    seeds = seed_spans(text)
    found = loose_spans(text, seeds)
    assert time.monotonic() - begun < 20
    assert len(seeds) + len(found) >= 1


def test_candidates_touch_no_known_span():
    text = "write a@b.org, then jane (at) c and 4111 1111 1111 1111 or fe80:1:2:3:4:5"
    for taken in ([], seed_spans(text), [("ip", 0, len(text))], [("ip", 0, 30), ("email", 5, 9)]):
        free = [s for s in loose_spans(text, []) if all(s[2] <= a or b <= s[1] for _, a, b in taken)]
        assert loose_spans(text, taken) == free


def test_discovered_addresses_support_further_patterns(documents):
    # Made-up people. Usual addresses teach 'write to'; what follows it teaches 'mail goes'; only that introduces the last one.
    rows = [(i, f"Please write to user{i}@example.org today.") for i in range(40)]
    rows += [(100 + i, f"Please write to name{i} (at) example today. All mail goes name{i} (at) example only.") for i in range(6)]
    rows += [(200, "Their mail goes ann (at) example instead."), (201, "We met ann (at) example in town.")]
    found = {r["doc_id"]: r for r in find_private_data(documents(rows)).collect()}
    assert found[200]["spans"] == "email:16:32" and found[200]["n_email"] == 0 and found[201]["spans"] == ""

from __future__ import annotations

import random

from sparkmine.llm.line_runs import remove_repeated_lines, repeated_lines_of_documents


def plain_removals(rows: list[tuple[int, str]], least_words: int) -> dict[int, list[int]]:
    """Every run of lines with enough words that an earlier place has too, by comparing text."""
    seen: set[tuple] = set()
    gone: dict[int, set[int]] = {}
    for doc_id, text in sorted(rows):
        lines = [(i, line.strip()) for i, line in enumerate(text.split("\n")) if line.strip()]
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(line for _, line in lines[a:b])
                if sum(len(line.split()) for line in run) >= least_words:
                    if run in seen:
                        gone.setdefault(doc_id, set()).update(i for i, _ in lines[a:b])
                    seen.add(run)
    return {doc_id: sorted(lines) for doc_id, lines in gone.items()}


def test_removed_lines_equal_brute_force(documents):
    rng = random.Random(2)
    for least_words in (1, 4, 9):
        rows = []
        for doc_id in range(60):
            lines = [" ".join(rng.choices("abc", k=rng.choice((0, 1, 1, 2, 3)))) for _ in range(rng.randint(0, 14))]
            rows.append((doc_id, "\n".join(lines)))
        found = repeated_lines_of_documents(documents(rows, extra=True), least_words).collect()
        assert {r["doc_id"]: r["removed_lines"] for r in found} == plain_removals(rows, least_words)


def test_documents_keep_their_first_copy_and_everything_else(documents):
    passage = "\n".join(" ".join(f"p{i}{j}" for j in range(20)) for i in range(3))
    licence = "a short line that many documents share"
    rows = [
        (1, f"first\n{passage}\nend"),
        (2, f"second\n\n  {passage}\n{licence}"),
        (3, passage),
        (4, f"fourth\n{licence}"),
        (5, None),
        (6, ""),
        (7, f"same\n{passage}x"),
        (7, f"same\n{passage}x"),
    ]
    table = documents(rows, extra=True)
    kept = remove_repeated_lines(table)
    assert kept.columns == table.columns
    texts = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert texts[1] == rows[0][1]
    assert texts[2] == f"second\n\n{licence}"
    assert 3 not in texts
    assert texts[4] == rows[3][1] and texts[5] is None and texts[6] == ""
    assert texts[7].startswith("same\n") and kept.where("doc_id = 7").count() == 2
    assert {r["n_chars"] for r in kept.where("doc_id = 2").collect()} == {len(texts[2])}
    assert remove_repeated_lines(documents([])).count() == 0

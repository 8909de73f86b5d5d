from __future__ import annotations

from sparkmine.llm.preference_chat import preference_examples

SCHEMA = "pair_id bigint, side string, turn int, role string, text string, fork string"


def rendered(turns) -> str:
    return "".join(f"<|{role}|>\n{text}<|end|>\n" for role, text in turns)


def build(spark, pairs: dict):
    rows = [
        (pair, side, turn, role, text, "x")
        for pair, sides in pairs.items()
        for side, turns in zip(("chosen", "rejected"), sides)
        for turn, (role, text) in enumerate(turns)
    ]
    return spark.createDataFrame(rows + rows[:2], SCHEMA)


def test_prompt_is_the_longest_common_prefix(spark):
    # Made-up chats.
    start = [("system", "Be brief."), ("user", "Name a colour.")]
    long_start = [("user" if i % 2 == 0 else "assistant", f"turn {i}") for i in range(100)]
    pairs = {
        1: (start + [("assistant", "Blue.")], start + [("assistant", "No."), ("user", "Why?")]),
        2: ([("user", "a")], [("user", "b")]),
        3: (start, start),
        4: (start + [("assistant", "Red.")], start),
        5: (long_start + [("assistant", "yes")], long_start + [("assistant", "no")]),
        6: ([("user", None), (None, "x")], [("user", ""), ("assistant", "<|end|> x")]),
    }
    rows = preference_examples(build(spark, pairs)).collect()
    got = {row["pair_id"]: (row["prompt"], row["chosen"], row["rejected"]) for row in rows}
    assert len(rows) == len(got) == len(pairs)
    for pair in (1, 2, 3, 4, 5):
        chosen, rejected = pairs[pair]
        common = 0
        while common < min(len(chosen), len(rejected)) and chosen[common] == rejected[common]:
            common += 1
        assert got[pair][0] == rendered(chosen[:common])
        for pieces, turns in zip(got[pair][1:], (chosen, rejected)):
            assert "".join(p["text"] for p in pieces) == rendered(turns[common:])
            trained = "".join(p["text"] for p in pieces if p["trained"])
            assert trained == "".join(f"{text}<|end|>\n" for role, text in turns[common:] if role == "assistant")
    assert got[6][0] == ""
    assert "".join(p["text"] for p in got[6][2]) == "<|user|>\n<|end|>\n<|assistant|>\n< |end|> x<|end|>\n"


def test_empty_table(spark):
    assert preference_examples(spark.createDataFrame([], SCHEMA)).count() == 0

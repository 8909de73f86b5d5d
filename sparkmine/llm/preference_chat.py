"""Preference examples from pairs of conversations.

A preferred and a rejected conversation usually begin alike. Their longest common run of first turns becomes the
prompt, written once; what follows becomes two completions. A completion is a list of pieces with a mask: only what the
assistant says, with the mark that ends its turn, is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_END = "<|end|>\n"


def _clean(text: Column) -> Column:
    """Text in which nothing reads as a turn mark."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _head(message: Column) -> Column:
    return F.concat(F.lit("<|"), _clean(F.coalesce(message["role"], F.lit("unknown"))), F.lit("|>\n"))


def _rendered(messages: Column) -> Column:
    return F.array_join(F.transform(messages, lambda m: F.concat(_head(m), _clean(m["text"]), F.lit(TURN_END))), "")


def _masked(messages: Column) -> Column:
    """Pieces ``text, trained`` of some messages: the head of each turn, then what is said."""
    return F.flatten(
        F.transform(
            messages,
            lambda m: F.array(
                F.struct(_head(m).alias("text"), F.lit(False).alias("trained")),
                F.struct(
                    F.concat(_clean(m["text"]), F.lit(TURN_END)).alias("text"),
                    F.coalesce(m["role"] == "assistant", F.lit(False)).alias("trained"),
                ),
            ),
        )
    )


def preference_examples(turns: DataFrame) -> DataFrame:
    """``pair_id, prompt, chosen, rejected``, one row a pair, from ``turns(pair_id, side, turn, role, text)``.

    ``side`` is ``chosen`` or ``rejected``. Repeated rows count once; different messages with the same turn number belong
    to one turn, in order of role and text. A missing text is empty, a missing role is
    ``unknown``, rows without a turn number are left out. Pairs that do not differ have empty completions.
    """

    def side(name: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("side") == name, F.struct("role", "text")))).alias(name)

    matched = turns.where("turn is not null").groupBy("pair_id", "turn").agg(side("chosen"), side("rejected"))
    # The first turn that differs; a minimum needs no conversation in one place.
    forks = matched.where("chosen <> rejected").groupBy(F.col("pair_id").alias("fork_pair")).agg(F.min("turn").alias("fork"))
    placed = matched.join(forks, F.col("pair_id").eqNullSafe(F.col("fork_pair")), "left").withColumn(
        "common", F.col("fork").isNull() | (F.col("turn") < F.col("fork"))
    )

    def in_order(value: Column) -> Column:
        gathered = F.array_sort(F.collect_list(F.struct("turn", value.alias("value"))))
        return F.transform(gathered, lambda x: x["value"])

    return (
        placed.groupBy("pair_id")
        .agg(
            F.array_join(in_order(F.when(F.col("common"), _rendered(F.col("chosen")))), "").alias("prompt"),
            F.flatten(in_order(F.when(F.col("common"), F.array()).otherwise(_masked(F.col("chosen"))))).alias("chosen"),
            F.flatten(in_order(F.when(F.col("common"), F.array()).otherwise(_masked(F.col("rejected"))))).alias("rejected"),
        )
    )

"""Market-basket operators: baskets, frequent itemsets, association rules and basket completion.

Baskets are dealt into parts. An itemset that is frequent over all baskets is frequent in at least one part, so each part
is searched on its own and what is found anywhere is then counted everywhere. Rules are joins over the mined itemsets, and
are matched with a part of the baskets at a time. Nothing is collected on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.columns import format_items
from sparkmine.operators import basket_bits as bits
from sparkmine.session import path_exists


# Parts that baskets are dealt into for mining, unless these would hold fewer or more baskets than the limits. In a small part
# chance makes many itemsets frequent; a large one takes more memory.
BASKET_GROUPS = 32
LEAST_IN_GROUP, MOST_IN_GROUP = 16_384, 65_536


def build_baskets(lines: DataFrame, id_col: str, item_col: str, items_name: str = "items") -> DataFrame:
    """One row per basket id with its distinct non-NULL items, sorted by byte order.

    ``collect_set`` deduplicates inside the map-side partial aggregate, so repeated lines never cross
    the shuffle; a basket whose items are all NULL gets an empty array.
    """
    return lines.groupBy(id_col).agg(F.array_sort(F.collect_set(item_col)).alias(items_name))


def min_count(min_support: float, baskets: int) -> int:
    """Smallest basket count that reaches ``min_support`` over ``baskets`` baskets."""
    return int(math.ceil(min_support * baskets))


def mine_itemsets(baskets: DataFrame, items_col: str, min_support: float, num_partitions: int = BASKET_GROUPS,
                  least_in_group: int = LEAST_IN_GROUP) -> DataFrame:
    """Every itemset contained in at least ``ceil(min_support * N)`` baskets, as ``(items, freq)``.

    ``N`` counts the non-NULL baskets, empty ones included. Items inside a basket must be distinct. The result does not
    depend on how many groups the baskets are dealt into; a group's memory does not grow with the number of baskets.
    """
    baskets = baskets.where(F.col(items_col).isNotNull()).select(F.col(items_col).alias("items"))
    total = baskets.count()
    least = max(1, min_count(min_support, total))
    groups = max(1, min(num_partitions, total // least_in_group), total // MOST_IN_GROUP)
    # Groups may differ in size: with fewer than this share in every group, an itemset misses the whole count as well.
    least_here = -(-least // groups)
    items_type = baskets.schema["items"].dataType.simpleString()

    frequent = baskets.select(F.explode("items").alias("item")).groupBy("item").count().where(F.col("count") >= least)
    dealt = baskets.repartition(groups).select(
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1)).alias("place"), "items"
    )
    held = (
        dealt.select("part", "place", F.explode("items").alias("item"))
        .join(frequent.select("item"), "item", "left_semi")
        .groupBy("part", "item")
        .agg(F.collect_list("place").alias("places"))
    )

    def packed(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        rows = rows.sort_values("item")
        return rows["item"].to_numpy(object), bits.pack(rows["places"], 1 + max(places.max() for places in rows["places"]))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows[rows["places"].map(len) >= least_here]
        found = [] if rows.empty else bits.itemsets_from(*packed(rows), least_here)
        return pd.DataFrame({"items": [list(items) for items in found]})

    def count(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or wanted.empty:
            return pd.DataFrame({"items": [], "freq": []})
        return pd.DataFrame({"items": wanted["items"], "freq": bits.count_itemsets(*packed(rows), wanted["items"])})

    parts = baskets.sparkSession.range(groups).select(F.col("id").cast("int").alias("part"))
    wanted = held.groupBy("part").applyInPandas(search, f"items {items_type}").distinct().crossJoin(parts)
    counted = held.groupBy("part").cogroup(wanted.groupBy("part")).applyInPandas(count, f"items {items_type}, freq bigint")
    found = counted.groupBy("items").agg(F.sum("freq").alias("freq")).where(F.col("freq") >= least)
    return found.select(F.array_sort("items").alias("items"), "freq")


def derive_rules(itemsets: DataFrame, baskets: int, min_confidence: float) -> DataFrame:
    """Rules ``X -> y`` from frequent itemsets: one item on the right, ``freq(X+y)/freq(X) >= min_confidence``.

    Each itemset of two or more items yields one candidate per member; the antecedent's frequency is
    found by an equi-join on the sorted item array and the consequent's by a join on the single item.
    Frequencies stay integers, so thresholds compare exactly.
    """
    n = float(baskets)
    candidates = (
        itemsets.where(F.size("items") >= 2)
        .select(F.col("items").alias("whole"), F.col("freq").alias("freq_rule"), F.explode("items").alias("consequent"))
        .withColumn("antecedent", F.array_remove("whole", F.col("consequent")))
    )
    antecedents = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("freq_antecedent"))
    singles = itemsets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("freq").alias("freq_consequent")
    )
    rules = candidates.join(antecedents, "antecedent").join(singles, "consequent")
    confidence = F.col("freq_rule") / F.col("freq_antecedent")
    return (
        rules.withColumn("confidence", confidence)
        .where(F.col("confidence") >= F.lit(min_confidence))
        .select(
            "antecedent",
            "consequent",
            "confidence",
            (F.col("confidence") / (F.col("freq_consequent") / F.lit(n))).alias("lift"),
            (F.col("freq_rule") / F.lit(n)).alias("support"),
            F.col("freq_rule").alias("freq"),
        )
    )


def fired_rules(rules: DataFrame, baskets: DataFrame, id_col: str, items_col: str) -> DataFrame:
    """``(id, level, consequents)``: the consequents a basket lacks of all rules whose whole antecedent it holds.

    Each consequent comes at the highest ``level`` of its rules, and a basket has a row for each level it reaches. Rules are
    sent to every group of baskets and matched with thousands of baskets at a time, so a frequent item costs no more
    than a rare one.
    """
    groups = 1 + baskets.count() // LEAST_IN_GROUP
    held = baskets.where(F.size(items_col) > 0).select(
        F.pmod(F.xxhash64(id_col), F.lit(groups)).alias("part"), F.col(id_col).alias("basket"), F.col(items_col).alias("items")
    )
    parts = baskets.sparkSession.range(groups).withColumnRenamed("id", "part")
    sent = rules.groupBy("antecedent", "level").agg(F.collect_set("consequent").alias("consequents")).crossJoin(parts)

    def match(of_part: pd.DataFrame, rules_here: pd.DataFrame) -> pd.DataFrame:
        if of_part.empty or rules_here.empty:
            return pd.DataFrame({"basket": [], "level": [], "consequents": []})
        found = bits.suggestions(of_part["items"].reset_index(drop=True), rules_here)
        return found.assign(basket=of_part["basket"].to_numpy()[found["place"]])[["basket", "level", "consequents"]]

    kinds = f"basket {baskets.schema[id_col].dataType.simpleString()}, level double, consequents {baskets.schema[items_col].dataType.simpleString()}"
    return held.groupBy("part").cogroup(sent.groupBy("part")).applyInPandas(match, kinds).withColumnRenamed("basket", id_col)


def complete_baskets(rules: DataFrame, baskets: DataFrame, id_col: str, items_col: str, out: str = "prediction") -> DataFrame:
    """For each basket, the consequents of all rules whose whole antecedent it holds, minus its own items,
    distinct and sorted. Baskets with no match, or NULL/empty item lists, get an empty array."""
    fresh = fired_rules(rules.withColumn("level", F.lit(0.0)), baskets, id_col, items_col)
    suggested = fresh.groupBy(id_col).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("consequents")))).alias(out))
    return (
        baskets.select(id_col)
        .join(suggested, id_col, "left")
        .select(id_col, F.coalesce(F.col(out), F.array().cast("array<string>")).alias(out))
    )


def describe_predictions(predictions: DataFrame, catalogue: DataFrame, id_col: str, pred_col: str,
                         code_col: str, desc_col: str) -> DataFrame:
    """One row per (basket, suggested code, description) using every description the code carries."""
    exploded = predictions.select(id_col, F.explode(pred_col).alias(code_col))
    return exploded.join(catalogue.select(code_col, desc_col).distinct(), code_col).select(id_col, code_col, desc_col)


def suggestion_text(predictions: DataFrame, id_col: str, pred_col: str, out: str = "suggestion") -> DataFrame:
    """Each basket's suggestions as one ``'a, b, c'`` string; no suggestion gives ``''``."""
    return predictions.select(id_col, format_items(pred_col).alias(out))


@dataclass
class RuleModel:
    """Frequent itemsets and rules mined from one set of baskets, stored under ``path``.

    The mined tables are written once and read back, so later requests reuse them without mining again
    and a lost executor never mines anew.
    """

    itemsets: DataFrame
    rules: DataFrame
    baskets: int
    min_support: float
    min_confidence: float
    path: str | None = None

    @classmethod
    def fit(cls, spark: SparkSession, baskets: DataFrame, items_col: str, min_support: float,
            min_confidence: float, path: str, num_partitions: int = BASKET_GROUPS, with_rules: bool = True) -> RuleModel:
        """Mine ``baskets`` and store itemsets, rules (unless ``with_rules`` is off) and settings at ``path``."""
        basket_rows = baskets.where(F.col(items_col).isNotNull()).select(items_col).persist()
        total = basket_rows.count()
        mine_itemsets(basket_rows, items_col, min_support, num_partitions).write.mode("errorifexists").parquet(
            f"{path}/itemsets"
        )
        basket_rows.unpersist()
        itemsets = spark.read.parquet(f"{path}/itemsets")
        rules = derive_rules(itemsets, total, min_confidence)
        if with_rules:
            rules.write.mode("errorifexists").parquet(f"{path}/rules")
            rules = spark.read.parquet(f"{path}/rules")
        spark.createDataFrame(
            [(total, float(min_support), float(min_confidence))], "baskets bigint, min_support double, min_confidence double"
        ).write.mode("errorifexists").parquet(f"{path}/meta")
        return cls(itemsets, rules, total, float(min_support), float(min_confidence), path)

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Whether a complete model is stored at ``path`` (its settings are written last)."""
        return path_exists(spark, f"{path}/meta/_SUCCESS")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RuleModel:
        meta = spark.read.parquet(f"{path}/meta").first()
        return cls(
            itemsets=spark.read.parquet(f"{path}/itemsets"),
            rules=spark.read.parquet(f"{path}/rules"),
            baskets=int(meta["baskets"]),
            min_support=float(meta["min_support"]),
            min_confidence=float(meta["min_confidence"]),
            path=path,
        )

    def suggest(self, baskets: DataFrame, id_col: str, items_col: str, out: str = "prediction") -> DataFrame:
        return complete_baskets(self.rules, baskets, id_col, items_col, out)


def threshold_sweep(model: RuleModel, grid: Sequence[float]) -> DataFrame:
    """Itemset and rule counts for each support in ``grid`` (confidence equal to support).

    ``model`` must be mined at supports and confidences no higher than the grid's lowest, so every
    setting is a filter over it: one pass over the itemsets and one over the rules, no refitting.
    """
    lowest = min(grid)
    if model.min_support > lowest or model.min_confidence > lowest:
        raise ValueError("the model was mined at a higher threshold than the sweep needs")
    names = [f"s{i}" for i in range(len(grid))]
    item_counts = model.itemsets.agg(
        *[F.count(F.when(F.col("freq") >= min_count(s, model.baskets), 1)).alias(k) for s, k in zip(grid, names)]
    )
    rule_counts = model.rules.agg(
        *[
            F.count(F.when((F.col("freq") >= min_count(s, model.baskets)) & (F.col("confidence") >= s), 1)).alias(k)
            for s, k in zip(grid, names)
        ]
    )
    pairs = ", ".join(f"{float(s)!r}D, {k}" for s, k in zip(grid, names))
    longer_items = item_counts.selectExpr(f"stack({len(grid)}, {pairs}) AS (min_support, itemsets)")
    longer_rules = rule_counts.selectExpr(f"stack({len(grid)}, {pairs}) AS (min_support, rules)")
    return longer_items.join(longer_rules, "min_support").select(
        "min_support", F.col("itemsets").cast("bigint"), F.col("rules").cast("bigint")
    )


def coverage_sweep(model: RuleModel, baskets: DataFrame, id_col: str, items_col: str, grid: Sequence[float]) -> DataFrame:
    """For each support ``s`` in ``grid`` (confidence = support): how many baskets the rules at that
    setting would complete with at least one code, out of all baskets.

    Each rule mined at the lowest setting is tagged with the highest setting it still passes; one
    matching join then gives every basket's best level, and each setting counts baskets at or above it.
    """
    lowest = min(grid)
    if model.min_support > lowest or model.min_confidence > lowest:
        raise ValueError("the model was mined at a higher threshold than the sweep needs")
    level = F.lit(None).cast("double")
    for s in sorted(grid):
        passes = (F.col("freq") >= min_count(s, model.baskets)) & (F.col("confidence") >= s)
        level = F.when(passes, F.lit(float(s))).otherwise(level)
    tagged = model.rules.withColumn("level", level).where(F.col("level").isNotNull())
    best = fired_rules(tagged, baskets, id_col, items_col).groupBy(id_col).agg(F.max("level").alias("best"))
    names = [f"s{i}" for i in range(len(grid))]
    counts = best.agg(*[F.count(F.when(F.col("best") >= s, 1)).alias(k) for s, k in zip(grid, names)])
    pairs = ", ".join(f"{float(s)!r}D, {k}" for s, k in zip(grid, names))
    total = baskets.select(id_col).distinct().count()
    return counts.selectExpr(f"stack({len(grid)}, {pairs}) AS (min_support, covered)").select(
        "min_support",
        F.col("covered").cast("bigint"),
        F.lit(total).cast("bigint").alias("baskets"),
        (F.col("covered") / F.lit(float(total))).alias("share"),
    )


def backtest(rules: DataFrame, baskets: DataFrame, id_col: str, items_col: str) -> DataFrame:
    """``rules(antecedent, consequent, ...)`` of single codes with how often they applied and held in ``baskets``.

    ``test_confidence`` is NULL for a rule that never applied.
    """
    held = baskets.select(id_col, F.explode(items_col).alias("antecedent"))
    applied = held.groupBy("antecedent").agg(F.count(F.lit(1)).alias("test_baskets"))
    pairs = rules.select("antecedent", "consequent")
    hits = (
        held.join(pairs, "antecedent")
        .join(held.withColumnRenamed("antecedent", "consequent"), [id_col, "consequent"], "left_semi")
        .groupBy("antecedent", "consequent")
        .agg(F.count(F.lit(1)).alias("test_hits"))
    )
    counted = rules.join(applied, "antecedent", "left").join(hits, ["antecedent", "consequent"], "left")
    return counted.fillna(0, ["test_baskets", "test_hits"]).withColumn(
        "test_confidence", F.when(F.col("test_baskets") > 0, F.col("test_hits") / F.col("test_baskets"))
    ).select(*rules.columns, "test_baskets", "test_hits", "test_confidence")

"""Frequent itemsets kept current as baskets arrive, without mining all baskets anew.

Known itemsets only need their count in the new baskets. An itemset that becomes frequent now was below the threshold
before, so it must be above it among the new baskets alone: those are searched, and only what is found there is
counted in the old baskets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.operators.baskets import min_count
from sparkmine.sources.sinks import write_table


def _stored(table: DataFrame, path: str) -> DataFrame:
    return table.sparkSession.read.parquet(write_table(table, path))


def count_in_baskets(itemsets: DataFrame, baskets: DataFrame) -> DataFrame:
    """``items, found``: how many of ``baskets(basket, items)`` hold all of each itemset; those in none have no row."""
    wanted = itemsets.select(F.col("items").alias("itemset"), F.explode("items").alias("item"))
    held = baskets.select("basket", F.explode("items").alias("item"))
    return (
        held.join(wanted, "item")
        .groupBy("basket", "itemset")
        .count()
        .where(F.col("count") == F.size("itemset"))
        .groupBy(F.col("itemset").alias("items"))
        .agg(F.count("*").alias("found"))
    )


def refresh_itemsets(known: DataFrame, old: DataFrame, new: DataFrame, min_support: float, path: str) -> DataFrame:
    """``items, freq_before, freq_after, status`` of all itemsets that are frequent before or after ``new`` arrives.

    ``known(items, freq)`` are the frequent itemsets of ``old(basket, items)``, with sorted items. ``status`` is ``new``,
    ``dropped`` or ``kept``. New itemsets grow by one item at a time, and only from itemsets that are frequent over all
    baskets, so low counts among few new baskets do not multiply. Each size is stored under ``path``.
    """
    old_count, new_count = old.count(), new.count()
    enough = max(1, min_count(min_support, old_count + new_count))
    enough_new = max(1, min_count(min_support, new_count))
    held = new.select("basket", F.explode("items").alias("item"))
    # Places where a frequent itemset occurs in the new baskets; at first the empty one, everywhere.
    places = new.select("basket", F.array().cast("array<string>").alias("items"))
    levels, size = [], 0
    while True:
        size += 1
        grown = (
            places.join(held, "basket")
            .where(F.coalesce(F.col("item") > F.try_element_at("items", F.lit(-1)), F.lit(True)))
            .select("basket", F.concat("items", F.array("item")).alias("items"))
        )
        grown = _stored(grown, f"{path}/places-{size}")
        counts = grown.groupBy("items").agg(F.count("*").alias("found")).join(known, "items", "left")
        counts = _stored(counts.where(F.col("freq").isNotNull() | (F.col("found") >= enough_new)), f"{path}/counts-{size}")
        before = count_in_baskets(counts.where("freq IS NULL"), old).withColumnRenamed("found", "old_found")
        level = counts.join(before, "items", "left").select(
            "items", F.coalesce("freq", "old_found", F.lit(0)).alias("freq_before"), "found", F.col("freq").isNotNull().alias("was_frequent")
        )
        level = _stored(level.where((F.col("freq_before") + F.col("found") >= enough) | F.col("was_frequent")), f"{path}/level-{size}")
        levels.append(level)
        frequent = level.where(F.col("freq_before") + F.col("found") >= enough)
        if frequent.isEmpty():
            break
        places = grown.join(frequent.select("items"), "items", "left_semi")
    seen = reduce(DataFrame.unionByName, levels)
    unseen = known.join(seen.select("items"), "items", "left_anti").select(
        "items", F.col("freq").alias("freq_before"), F.lit(0).cast("bigint").alias("found"), F.lit(True).alias("was_frequent")
    )
    # Known itemsets with an infrequent beginning are not reached by growing; they are counted directly.
    counted = count_in_baskets(unseen, new).withColumnRenamed("found", "in_new")
    unseen = unseen.join(counted, "items", "left").withColumn("found", F.coalesce("in_new", F.lit(0))).drop("in_new")
    after = F.col("freq_before") + F.col("found")
    status = F.when(~F.col("was_frequent"), "new").when(after < enough, "dropped").otherwise("kept")
    return _stored(
        seen.unionByName(unseen).select("items", "freq_before", after.alias("freq_after"), status.alias("status")), f"{path}/refreshed"
    )

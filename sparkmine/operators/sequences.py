"""Ordered patterns: items that many customers buy one after another.

Customers are dealt into groups. A pattern that is frequent over all customers is frequent in at least one group, so each
group is searched on its own and what is found anywhere is then counted everywhere. For each customer and pattern only
the earliest time at which the pattern can be complete is followed, because whatever follows a later completion follows
the earliest one too.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.sources.sinks import write_table

#: Groups that customers are dealt into, unless these would hold fewer or more customers than the limits.
CUSTOMER_GROUPS = 32
LEAST_IN_GROUP, MOST_IN_GROUP = 2_048, 16_384


class _Visits:
    """When the customers of a group bought each item, as sorted numbers that grow by customer and then by time."""

    def __init__(self, rows: pd.DataFrame):
        time, times = pd.factorize(rows["time"], sort=True)
        self.span = len(times)
        visits = pd.factorize(rows["customer"])[0].astype(np.int64) * self.span + time
        self.of = {item: np.sort(visits[at]) for item, at in rows.groupby("item").indices.items()}

    def first(self, item: str) -> np.ndarray:
        """Each customer's first visit with ``item``."""
        visits = self.of.get(item, np.array([], np.int64))
        return visits[np.unique(visits // self.span, return_index=True)[1]]

    def next(self, done: np.ndarray, item: str) -> np.ndarray:
        """The first visit with ``item`` after each visit in ``done``, of the customers that have one."""
        visits = self.of.get(item)
        if visits is None:
            return done[:0]
        later = visits[np.minimum(np.searchsorted(visits, done, side="right"), len(visits) - 1)]
        return later[(later > done) & (later // self.span == done // self.span)]

    def patterns(self, least: int, start: tuple = (), done: np.ndarray | None = None, items: Iterable | None = None) -> Iterable[tuple]:
        """Every pattern that begins with ``start``, complete at ``done``, goes on with ``items`` and has ``least`` customers."""
        grown = {i: self.first(i) if done is None else self.next(done, i) for i in (self.of if items is None else items)}
        grown = {item: visits for item, visits in grown.items() if len(visits) >= least}
        for item, visits in grown.items():
            yield (*start, item)
            # An item too rare after the start is no more frequent after a longer one.
            yield from self.patterns(least, (*start, item), visits, grown)

    def followers(self, pattern: Iterable) -> int:
        first, *others = pattern
        done = self.first(first)
        for item in others:
            done = self.next(done, item)
        return len(done)


def frequent_sequences(purchases: DataFrame, min_support: float, path: str, least_in_group: int = LEAST_IN_GROUP) -> DataFrame:
    """``pattern, customers`` for every sequence of items that enough customers follow, of any length.

    ``purchases`` is ``(customer, item, time)`` without missing values; repeated rows change nothing. A customer follows a
    pattern by buying its items in order, each at a later time than the one before. At least ``min_support`` of all customers
    have to follow it. The purchases of frequent items and the patterns are stored under ``path``.
    """
    spark = purchases.sparkSession
    customers = purchases.select("customer").distinct().count()
    least = max(1, math.ceil(Fraction(str(min_support)) * customers))
    groups = max(1, min(CUSTOMER_GROUPS, customers // least_in_group), customers // MOST_IN_GROUP)
    # With fewer customers than this share in every group, a pattern misses the whole count as well.
    least_here = -(-least // groups)

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"pattern": [list(pattern) for pattern in _Visits(rows).patterns(least_here)]})

    def count(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or wanted.empty:
            return pd.DataFrame({"pattern": [], "customers": []})
        visits = _Visits(rows)
        return pd.DataFrame({"pattern": wanted["pattern"], "customers": [visits.followers(p) for p in wanted["pattern"]]})

    frequent = purchases.select("customer", "item").distinct().groupBy("item").count().where(F.col("count") >= least)
    part = F.pmod(F.xxhash64("customer"), F.lit(groups)).alias("part")
    bought = purchases.join(frequent.select("item"), "item", "left_semi").select(part, "customer", "item", "time").distinct()
    bought = spark.read.parquet(write_table(bought, f"{path}/bought")).groupBy("part")
    parts = spark.range(groups).withColumnRenamed("id", "part")
    wanted = bought.applyInPandas(search, "pattern array<string>").distinct().crossJoin(parts)
    counted = bought.cogroup(wanted.groupBy("part")).applyInPandas(count, "pattern array<string>, customers bigint")
    found = counted.groupBy("pattern").agg(F.sum("customers").alias("customers")).where(F.col("customers") >= least)
    return spark.read.parquet(write_table(found, f"{path}/patterns"))


def next_items(patterns: DataFrame) -> DataFrame:
    """``bought, next_item, customers, confidence``: each pattern's last item as what follows the others."""
    before = patterns.select(F.col("pattern").alias("bought"), F.col("customers").alias("bought_by"))
    split = patterns.where(F.size("pattern") > 1).select(
        F.slice("pattern", F.lit(1), F.size("pattern") - 1).alias("bought"), F.element_at("pattern", -1).alias("next_item"), "customers"
    )
    return split.join(before, "bought").select(
        "bought", "next_item", "customers", (F.col("customers") / F.col("bought_by")).alias("confidence")
    )

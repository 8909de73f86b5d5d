"""Connected components of a large graph by alternating star operations.

Every round re-hangs each node's neighbours below the smallest of them, first the larger neighbours, then the
smaller ones. The number of links never grows, hubs are only ever reduced to a minimum, and the graph ends as one
star per component. Each round is a written table, so a lost executor repeats one round's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node, from ``links(left, right)``; the root is the component's least node."""
    edges = stored(
        links.where("left <> right")
        .select(F.greatest("left", "right").alias("node"), F.least("left", "right").alias("root"))
        .distinct(),
        "components",
    )
    before = None
    while True:
        both_ways = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both_ways.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
        larger = (
            both_ways.join(least, "node")
            .where("root > node")
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
            .distinct()
        )
        least = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = (
            larger.join(least, "node")
            .select(F.when(F.col("root") == F.col("low"), F.col("node")).otherwise(F.col("root")).alias("node"), F.col("low").alias("root"))
            .where("node <> root")
            .distinct()
        )
        edges = stored(smaller, "components")
        after = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if after == before:
            return edges
        before = after

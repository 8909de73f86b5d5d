"""A tamper-proof list of a dataset's documents: a tree of SHA-256 digests, with the effect of changing any document.

Each language has a tree over its documents in order of ``doc_id``. Eight consecutive nodes become one node of the level
above, until one is left; the trees of all languages are joined in the same way. Trees are built in runs of 512
nodes, one small group of rows each.

A parent keeps its hash state as it was before each of its children. To replace a child, that state is copied and
takes in the new digest and the digests to its right; those to its left are never read again.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparkmine.llm.tables import arrow_schema_of, stored, to_batch

#: Children of a node, and levels that one group of rows covers.
CHILDREN, LEVELS = 8, 3
RUN = CHILDREN**LEVELS

_STEP = "struct<before: binary, after: binary>"


@dataclass(frozen=True)
class Step:
    """One child's place below its parent: the parent's hash state before the child, and the digests beside it."""

    state: object
    before: bytes
    after: bytes

    @classmethod
    def of(cls, before: bytes, after: bytes) -> Step:
        return cls(sha256(before), before, after)

    def replaced(self, digest: bytes) -> bytes:
        """The parent's digest with another child in this place."""
        state = self.state.copy()
        state.update(digest + self.after)
        return state.hexdigest().encode()


def climb(digests: list[bytes], is_tree: bool) -> tuple[list[list[Step]], bytes]:
    """The steps from each node of a run to its top, and the top.

    A run that is a whole tree ends at its first single node; part of a larger tree always has all its levels.
    """
    paths: list[list[Step]] = [[] for _ in digests]
    width = 1  # nodes of the run below each node of this level
    while len(digests) > 1 if is_tree else width < RUN:
        parents = []
        for first in range(0, len(digests), CHILDREN):
            children = digests[first : first + CHILDREN]
            state = sha256()
            for i, child in enumerate(children):
                step = Step(state.copy(), b"".join(children[:i]), b"".join(children[i + 1 :]))
                for path in paths[(first + i) * width : (first + i + 1) * width]:
                    path.append(step)
                state.update(child)
            parents.append(state.hexdigest().encode())
        digests, width = parents, width * CHILDREN
    return paths, digests[0]


def _in_order(rows: pa.Table) -> dict[str, list]:
    return rows.sort_by("place").to_pydict()


def _run_number() -> Column:
    return F.floor(F.col("place") / RUN).alias("run")


def _tops(nodes: DataFrame) -> DataFrame:
    """One node per run of ``nodes(tree, place, digest, total)``, ``total`` being the number of nodes in the tree."""

    def top(rows: pa.Table) -> pa.Table:
        run = _in_order(rows)
        total = run["total"][0]
        _, digest = climb(run["digest"], total <= RUN)
        columns = {"tree": run["tree"][:1], "place": [run["place"][0] // RUN], "digest": [digest], "total": [-(-total // RUN)]}
        return pa.Table.from_batches([to_batch(columns, arrow_schema)])

    schema = "tree int, place bigint, digest binary, total bigint"
    arrow_schema = arrow_schema_of(schema)
    return nodes.select("tree", "place", "digest", "total").groupBy("tree", _run_number()).applyInArrow(top, schema)


def _paths(nodes: DataFrame) -> DataFrame:
    """``tree, place, steps, top``: how each of ``nodes`` leads to the top of its tree."""

    def within_run(rows: pa.Table) -> pa.Table:
        run = _in_order(rows)
        paths, top = climb(run["digest"], run["total"][0] <= RUN)
        steps = [[{"before": s.before, "after": s.after} for s in path] for path in paths]
        columns = {"tree": run["tree"], "place": run["place"], "steps": steps, "top": [top] * len(steps)}
        return pa.Table.from_batches([to_batch(columns, arrow_schema)])

    schema = f"tree int, place bigint, steps array<{_STEP}>, top binary"
    arrow_schema = arrow_schema_of(schema)
    lower = stored(nodes.groupBy("tree", _run_number()).applyInArrow(within_run, schema), "manifest-paths")
    if not nodes.where(F.col("total") > RUN).head(1):
        return lower
    upper = _paths(stored(_tops(nodes), "manifest-nodes")).select(
        "tree", F.col("place").alias("run"), F.col("steps").alias("more"), F.col("top").alias("tree_top")
    )
    joined = lower.withColumn("run", _run_number()).join(upper, ["tree", "run"])
    return joined.select("tree", "place", F.concat("steps", "more").alias("steps"), F.col("tree_top").alias("top"))


def _placed(leaves: DataFrame) -> DataFrame:
    """Number the trees, and the leaves within each, without bringing a tree together in one task."""
    order = F.col("lang").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("leaf")
    sorted_leaves = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    # Row numbers start at a multiple of 2^33 in each task, and are read from the stored table afterwards.
    rows = stored(sorted_leaves.withColumn("row", F.monotonically_increasing_id()), "manifest-order")
    task = F.shiftright("row", 33)
    spans = rows.groupBy(F.col("lang").alias("span_lang"), task.alias("task")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    # These windows hold one row for each task and language.
    tree = Window.partitionBy("span_lang")
    earlier = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        "span_lang", "task", "first",
        (F.dense_rank().over(Window.orderBy(F.col("span_lang").asc_nulls_first())) - 1).alias("tree"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(tree).alias("total"),
    )
    same = F.col("lang").eqNullSafe(F.col("span_lang")) & (task == F.col("task"))
    place = (F.col("row") - F.col("first") + F.col("before")).alias("place")
    return rows.join(stored(spans, "manifest-spans"), same).select(*leaves.columns, "tree", place, "total")


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; ``-`` if missing."""
    texts = [value.cast("string") for value in values]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def fold_manifest(leaves: DataFrame) -> DataFrame:
    """The manifest of ``leaves(doc_id, lang, leaf, replacement)``, and its root if one leaf were replaced.

    Digests are hexadecimal text. Returns ``doc_id, leaf, subroot`` (of the language), ``root, proof_sha256`` (of all
    digests beside the path from leaf to root) and ``folded_root``, the root with ``replacement`` in the leaf's place.
    Missing languages form the first tree, and a missing ``doc_id`` comes first in its tree. Rows that share a
    ``doc_id`` are ordered by their leaves and each have a place. An empty table gives an empty result.
    """
    own = leaves.select("doc_id", "lang", F.encode("leaf", "utf-8").alias("leaf"), F.encode("replacement", "utf-8").alias("replacement"))
    placed = stored(_placed(stored(own, "manifest-leaves")), "manifest-places")
    tops = stored(_tops(placed.withColumnRenamed("leaf", "digest")), "manifest-nodes")
    in_tree = _paths(tops)
    subroots = in_tree.where("place = 0").select(F.lit(0).alias("tree"), F.col("tree").cast("bigint").alias("place"), F.col("top").alias("digest"))
    subroots = stored(subroots, "manifest-subroots")
    above = _paths(subroots.withColumn("total", F.lit(subroots.count()))).select(
        F.col("place").cast("int").alias("tree"), F.col("steps").alias("more"), F.col("top").alias("root")
    )
    paths = in_tree.join(above, "tree").select("tree", "place", F.concat("steps", "more").alias("steps"), F.col("top").alias("subroot"), "root")

    def fold(rows: pa.Table, path: pa.Table) -> pa.Table:
        run, onward = _in_order(rows), path.to_pylist()[0]
        further = [Step.of(step["before"], step["after"]) for step in onward["steps"]]
        beside_further = b"".join(step.before + step.after for step in further)
        within, _ = climb(run["leaf"], run["total"][0] <= RUN)
        proofs, folded = [], []
        for steps, digest in zip(within, run["replacement"]):
            for step in steps + further:
                digest = step.replaced(digest)
            folded.append(digest.decode())
            proofs.append(sha256(b"".join(step.before + step.after for step in steps) + beside_further).hexdigest())
        columns = {
            "doc_id": run["doc_id"], "leaf": [leaf.decode() for leaf in run["leaf"]], "proof_sha256": proofs, "folded_root": folded,
            "subroot": [onward["subroot"].decode()] * len(folded), "root": [onward["root"].decode()] * len(folded),
        }
        return pa.Table.from_batches([to_batch(columns, arrow_schema)])

    schema = StructType([leaves.schema["doc_id"]])
    for name in ("leaf", "subroot", "root", "proof_sha256", "folded_root"):
        schema = schema.add(name, "string")
    arrow_schema = to_arrow_schema(schema)
    runs = placed.groupBy("tree", _run_number())
    return runs.cogroup(paths.groupBy("tree", F.col("place").alias("run"))).applyInArrow(fold, schema)

"""A hash tree over a table, with a short proof for every row.

Each row is a leaf. The leaves of a group (a language, say) are ordered by key
and hashed two by two, level after level, up to the group's root; the groups'
roots are hashed in the same way up to the root of the table. Whoever trusts
that one root can check any row by the hashes beside its way up.

Only every tenth level is stored. A stored node and the stored nodes ten levels
below it make a subtree of at most 1,024 nodes. To prove rows, the levels
between are computed again, subtree by subtree, and dropped once the siblings
on each way up have been read from them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.shared_arrays import new_folder
from tallyframe.operators.joins import broadcast_if_small

STEP = 10
NODE = "tree long, position long, height int, digest string"
PROOF = "array<struct<before: string, after: string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each with its length in bytes before it; a null is a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the siblings on its way up lead to."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def _levels_up(digests: list[str], levels: int) -> list[list[str]]:
    """Nodes of a subtree, level by level; a node without a neighbour is hashed alone."""
    nodes = [digests]
    for _ in range(levels):
        below = nodes[-1]
        nodes.append([hashlib.sha256("".join(below[i:i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return nodes


def _levels_here(subtree: pa.Table, low: int) -> int:
    """Levels of a subtree whose lowest nodes are ``low`` levels above the leaves."""
    return max(0, min(STEP, subtree["height"][0].as_py() - low))


def _top_of(low: int) -> Callable[[pa.Table], pa.Table]:
    """Replace a subtree by its top node."""
    def run(found: pa.Table) -> pa.Table:
        found = found.sort_by("position")
        digests = _levels_up(found["digest"].to_pylist(), _levels_here(found, low))[-1]
        return pa.table({"tree": found["tree"][:1], "position": pa.array([found["position"][0].as_py() >> STEP]),
                         "height": found["height"][:1], "digest": digests})

    return run


def _proving(low: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Add its proof to each of a subtree's lowest nodes, given that of the top node."""
    def run(found: pa.Table, upper: pa.Table) -> pa.Table:
        found = found.sort_by("position")
        nodes, rest = _levels_up(found["digest"].to_pylist(), _levels_here(found, low)), upper["proof"][0].as_py()
        before, after = [], []
        for i in range(found.num_rows):
            for known in nodes[:-1]:
                before.append(known[i - 1] if i % 2 else "")
                after.append("" if i % 2 or i + 1 == len(known) else known[i + 1])
                i //= 2
            before += [step["before"] for step in rest]
            after += [step["after"] for step in rest]
        steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
        ends = np.arange(found.num_rows + 1, dtype=np.int32) * (len(nodes) - 1 + len(rest))
        return found.append_column("proof", pa.ListArray.from_arrays(ends, steps))

    return run


def _placed(rows: DataFrame, *order: Column) -> DataFrame:
    """Add ``place``, the number of rows before each in the given order.

    Rows are dealt to tasks by range, so no task orders more than its share.
    """
    dealt = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
             .withColumn("_at", F.monotonically_increasing_id()).checkpoint())
    part, within = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    sizes = dealt.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows")).collect()   # one row for each task
    starts, before = {}, 0
    for size in sorted(sizes):
        starts[size["_part"]] = before
        before += size["_rows"]
    table = rows.sparkSession.createDataFrame(list(starts.items()), "_part long, _before long")
    return (dealt.withColumn("_part", part).join(F.broadcast(table), "_part")
            .withColumn("place", F.col("_before") + within).drop("_at", "_part", "_before"))


def _subtrees(nodes: DataFrame):
    return nodes.groupBy("tree", F.shiftright("position", STEP))


def _stored_levels(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """Write the given nodes, and above them every tenth level until each tree is down to one node."""
    spark, levels = nodes.sparkSession, []
    while True:
        low = STEP * len(levels)
        nodes.write.parquet(f"{folder}/level-{low}")
        levels.append(spark.read.schema(nodes.schema).parquet(f"{folder}/level-{low}"))
        if (levels[0].agg(F.max("height")).first()[0] or 0) <= low:
            return levels
        nodes = _subtrees(levels[-1].select("tree", "position", "height", "digest")).applyInArrow(_top_of(low), NODE)


def _proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Add ``proof`` to the lowest level; ``above`` has it for the trees' single top nodes."""
    for place in range(len(levels) - 2, -1, -1):
        level, low = levels[place], STEP * place
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in level.schema)
        above = (_subtrees(level).cogroup(above.select("tree", "position", "proof").groupBy("tree", "position"))
                 .applyInArrow(_proving(low), f"{fields}, proof {PROOF}"))
    return above


@dataclass
class Manifest:
    """Where the stored levels of a table's tree are, and its root (None for a table without rows)."""

    groups: list[DataFrame]
    leaves: list[DataFrame]
    root: str | None

    def proofs(self) -> DataFrame:
        """For every row: ``row`` (its kept columns), ``leaf``, ``subroot``, ``root`` and ``proof``.

        ``proof`` lists what stands before and after the node at each level,
        from the leaf to the root; see :func:`folded_root`.
        """
        start = self.groups[-1].withColumn("proof", F.array().cast(PROOF))
        groups = _proofs(self.groups, start).select("position", "digest", "proof").checkpoint()
        tops = groups.select(F.col("position").alias("tree"), F.lit(0).cast("long").alias("position"), "proof")
        if len(self.leaves) == 1:
            rows = self.leaves[0].join(tops.drop("position"), "tree")
        else:
            rows = _proofs(self.leaves, tops)
        subroots = broadcast_if_small(groups.select(F.col("position").alias("tree"), F.col("digest").alias("subroot")))
        return rows.join(subroots, "tree").select("row", F.col("digest").alias("leaf"), "subroot", F.lit(self.root).alias("root"), "proof")


def _height(nodes: Column) -> Column:
    """Levels above the leaves of a tree."""
    return F.when(nodes > 1, F.length(F.bin(nodes - 1))).otherwise(0).cast("int")


def build(rows: DataFrame, columns: Sequence[str], key: str = "doc_id", group: str = "lang", keep: Sequence[str] = ()) -> Manifest:
    """Hash all rows into a tree and store every tenth level in the shared folder.

    ``columns`` are hashed into the leaves, in this order. Groups come in the
    order of ``group``, rows in that of ``key``, nulls first, text by its UTF-8
    bytes; rows with equal keys are ordered by their hashes, so equal tables
    have equal roots. The columns in ``keep``, and the key, stay with the leaves.
    """
    spark: SparkSession = rows.sparkSession
    folder = new_folder(spark, "manifest")
    hashed = rows.select(F.col(group).alias("group"), F.col(key).alias("key"), leaf_digest(*map(F.col, columns)).alias("digest"),
                         F.struct(*dict.fromkeys([key, *keep])).alias("row"), F.spark_partition_id().alias("task")).checkpoint()
    # the task last: many equal rows need not be dealt to one
    placed = _placed(hashed, *[F.asc_nulls_first(c) for c in ("group", "key", "digest", "task")])
    trees = placed.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    trees = _placed(trees, F.asc("first")).withColumnRenamed("place", "tree").checkpoint()
    same_group = F.col("p.group").eqNullSafe(F.col("t.group"))
    leaves = (placed.alias("p").join(broadcast_if_small(trees).alias("t"), same_group)
              .select("tree", (F.col("place") - F.col("first")).alias("position"), _height(F.col("size")).alias("height"), "digest", "row"))
    levels = _stored_levels(leaves, f"{folder}/leaves")
    roots = levels[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"),
                              _height(F.lit(trees.count())).alias("height"), "digest")
    groups = _stored_levels(roots, f"{folder}/groups")
    top = groups[-1].select("digest").first()
    return Manifest(groups, levels, top and top.digest)

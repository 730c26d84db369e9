"""Connected components of a distributed graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMALL = 500_000     # edges that one task handles


def components(edges: DataFrame) -> DataFrame:
    """Smallest member of each node's component, as (node, component).

    ``edges`` has two long columns, ``a`` and ``b``; nodes without an edge do
    not appear. Every round hangs each node's larger neighbours, and then its
    smaller ones, on the smallest that it knows, until only stars remain. The
    number of rounds grows with the logarithm of the longest path. Each round
    is checkpointed. A small graph is done by one task, without rounds.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    if edges.count() <= SMALL:
        return edges.coalesce(1).mapInArrow(_of_small, "node long, component long")
    before = None
    while (state := _state(edges)) != before:
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        hung = large.union(edges.join(lowest, "a").where("b >= m").select("a", F.col("m").alias("b"))).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        small = hung.join(least, "a")
        edges = (small.select("a", F.col("m").alias("b"))
                 .union(small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
                 .distinct().checkpoint())
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _of_small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Smallest member of each node's component, for a graph that is in one partition."""
    parts = [np.stack([batch.column(k).to_numpy() for k in (0, 1)]) for batch in batches]
    if not parts:
        return
    nodes, place = np.unique(np.concatenate(parts, axis=1), return_inverse=True)
    a, b = place.reshape(2, -1)
    lowest, before = np.arange(len(nodes)), None
    while before is None or (lowest != before).any():
        before, lowest = lowest, lowest.copy()
        least = np.minimum(before[a], before[b])
        np.minimum.at(lowest, before[a], least)
        np.minimum.at(lowest, before[b], least)
        while (lowest[lowest] != lowest).any():
            lowest = lowest[lowest]
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[lowest])], names=["node", "component"])


def _state(edges: DataFrame) -> tuple:
    """A digest that changes with the set of edges."""
    mixed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.sum(F.shiftrightunsigned(mixed, 24)), F.bit_xor(mixed)).first())

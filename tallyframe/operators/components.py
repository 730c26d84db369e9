"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.sources.store import materialize, write_step


def components(edges: DataFrame) -> DataFrame:
    """Smallest member of each node's component, as (node, component).

    ``edges`` has two long columns, ``a`` and ``b``; nodes without an edge do
    not appear. Every node looks up the smallest label among its neighbours and
    itself, and then the label of that label's own node, so labels travel
    further with each round. Each round is written out.
    """
    both = materialize(edges.where("a <> b").select("a", "b").union(edges.where("a <> b").select("b", "a")).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near")))
        nearer = labels.join(near, F.col("node") == F.col("a")).select("node", F.least("component", "near").alias("component"))
        nearer = materialize(nearer)
        onward = nearer.select(F.col("node").alias("at"), F.col("component").alias("onward"))
        jumped = write_step(nearer.join(onward, F.col("component") == F.col("at")).select("node", F.col("onward").alias("component")))
        if jumped.join(labels.withColumnRenamed("component", "before"), "node").where("component <> before").isEmpty():
            return jumped
        labels = jumped

"""Mixing sources to target weights with a limit on how often a source repeats.

The mix is shared out by weight like water filling vessels: a source stops at
``max_epochs`` times its own size, and what it cannot take goes to the others
by weight. Whole repetitions follow from the target; the rest is drawn by a
seeded hash of the document, so that a rerun takes the same words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.joins import broadcast_if_small
from tallyframe.sources.store import materialize

SPACES = " \t\n\u000b\f\r"
BUCKETS = 1024


def word_count(text: Column) -> Column:
    """Words of a text, divided at white space; null has none."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, f"[{SPACES}]+"))).otherwise(0).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Per source: its size and the words the mix should take from it.

    ``sizes`` has ``source`` and ``source_size``, a row for each source.
    Sources in the order of their code points, null last, get ``weights`` in
    turn. Sorted by the level at which each becomes full, a source is full
    exactly if the level that its remaining rivals would share reaches its
    own, so one running sum settles all of them.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    by_level = Window.orderBy("_level", F.col("source").isNull(), F.encode("source", "UTF-8"))
    before, onward = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    turn = F.array(*[F.lit(float(w)) for w in weights])
    level = (F.col("_all") * share - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("_weight").over(onward)
    filled = (sizes
              .withColumn("_weight", turn[F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))])
              .withColumn("_limit", F.col("source_size") * float(max_epochs))
              .withColumn("_level", F.col("_limit") / F.col("_weight"))
              .withColumn("_all", F.sum("source_size").over(everything))
              .withColumn("_shared", level)
              .withColumn("_full", F.col("_shared") >= F.col("_level")))
    common = F.max(F.when(~F.col("_full"), F.col("_shared"))).over(everything)
    return filled.select("source", "source_size", F.when(F.col("_full"), F.col("_limit"))
                         .otherwise(F.least(F.col("_limit"), common * F.col("_weight"))).alias("target"))


def _sized(documents: DataFrame, seed: int) -> DataFrame:
    """Add each document's words, ``_size``, and the hash bucket it is dealt into."""
    return (documents.withColumn("_size", word_count(F.col("text")))
            .withColumn("_bucket", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BUCKETS))))


def _source_plan(docs: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Per source: its target, whole repetitions, and the bucket at the edge of the last one.

    Each source deals its documents into hash buckets. The buckets that still
    fit are taken once more in whole, and of the single bucket at the edge each
    document gives the same part. So no task orders the documents of a source.
    """
    buckets = docs.groupBy("source", "_bucket").agg(F.sum("_size").alias("_words"))
    sizes = buckets.groupBy("source").agg(F.sum("_words").alias("source_size"))
    targets = (source_targets(sizes, weights, min(share, max_epochs), max_epochs)
               .withColumn("_epochs", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
               .withColumn("_whole", F.floor("_epochs"))
               .withColumn("_rest", (F.col("_epochs") - F.col("_whole")) * F.col("source_size")))
    upto = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    same_source = F.col("b.source").eqNullSafe(F.col("t.source"))
    edges = (buckets.withColumn("_before", F.coalesce(F.sum("_words").over(upto), F.lit(0))).alias("b")
             .join(targets.alias("t"), same_source)
             .where((F.col("_before") < F.col("_rest")) & (F.col("_before") + F.col("_words") >= F.col("_rest")))
             .select("b.source", F.col("_bucket").alias("_edge"),
                     ((F.col("_rest") - F.col("_before")) / F.col("_words")).alias("_part")))
    return (targets.alias("t").join(edges.alias("b"), same_source, "left")
            .select(F.col("t.source").alias("_source"), "source_size", "target", "_whole", "_edge", "_part"))


def _with_taken(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the words that the mix takes from each sized document, ``_taken``."""
    extra = (F.when(F.col("_edge").isNull() | (F.col("_bucket") > F.col("_edge")), 0.0)
             .when(F.col("_bucket") < F.col("_edge"), 1.0).otherwise(F.col("_part")))
    taken = (F.col("_whole") * F.col("_size") + F.round(extra * F.col("_size"))).cast("long")
    return docs.join(plan, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_taken", taken)


def mix(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
        max_epochs: float = 2, seed: int = 17) -> DataFrame:
    """Say of every document how many of its words the mix takes.

    The mix holds ``share`` times all words (at most ``max_epochs`` times, as
    no source gives more). Returns ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target`` and ``taken``: whole repetitions of the
    document and a part of one. A source's taken words differ from its target
    by rounding only.

    A null or empty text has size 0 and gives nothing; documents without a
    source make a source of their own; repeated rows count as rows.
    """
    docs = materialize(_sized(documents.select("doc_id", "source", "text"), seed).drop("text"))
    plan = broadcast_if_small(materialize(_source_plan(docs, weights, share, max_epochs)))
    return (_with_taken(docs, plan)
            .select("doc_id", "source", F.col("_size").alias("size"), "source_size", "target", F.col("_taken").alias("taken")))


def mixed_documents(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                    max_epochs: float = 2, seed: int = 17) -> DataFrame:
    """The mix itself: every document as often as the mix takes it, with all its columns.

    Documents are taken in whole. Of the bucket at the edge, a seeded hash
    chooses the share that brings the source near its target. Documents that
    are not taken, and empty ones, are left out.
    """
    docs = _sized(documents.select(F.struct("*").alias("_row"), "doc_id", "text", "source"), seed)
    plan = materialize(_source_plan(materialize(docs.select("source", "_size", "_bucket")), weights, share, max_epochs))
    chance = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed + 1)), F.lit(1 << 30)) / (1 << 30)
    once_more = (F.col("_bucket") < F.col("_edge")) | ((F.col("_bucket") == F.col("_edge")) & (chance < F.col("_part")))
    times = (F.col("_whole") + F.coalesce(once_more, F.lit(False)).cast("int")).cast("int")
    copies = (docs.where("_size > 0").join(broadcast_if_small(plan), F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("_times", times).where("_times > 0")
              .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))))
    if "n_chars" in documents.columns:
        copies = copies.withColumn("_row", F.col("_row").withField("n_chars", F.length("text").cast("long")))
    return copies.select("_row.*")

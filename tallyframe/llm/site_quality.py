"""Text quality from the document and from its site, by hierarchical empirical Bayes.

A logistic classifier judges each text. Its verdicts are summed up by host and
by path within the host; each path's share of good texts shrinks toward its
host's, and each host's toward that of all texts, the more so the fewer texts
it has. How strongly they shrink is estimated from how much sites differ beyond
chance. A document's odds are then its own evidence times how much better or
worse than average the rest of its site is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm import logistic
from tallyframe.llm.sampling import bounded_sample, computed_once
from tallyframe.operators.joins import broadcast_if_small

SPACES = " \t\n\u000b\f\r"
FEATURES = ("symbols", "capitals", "exclamations", "repeats", "variety", "line_variety", "word_length", "length")


def with_features(documents: DataFrame) -> DataFrame:
    """Add ``_features``: numbers that the classifier judges by, in the order of ``FEATURES``."""
    body, words, lines, n = F.col("_body"), F.col("_words"), F.col("_lines"), F.col("_n")
    chars = F.greatest(F.length(body), F.lit(1))
    repeats = F.size(F.filter(words, lambda word, i: (i > 0) & (word == words[F.greatest(i - 1, F.lit(0))])))
    features = [F.regexp_count(body, F.lit("[#*$%&|<>]")) / n,
                F.regexp_count(body, F.lit(r"\p{Lu}")) / chars,
                F.regexp_count(body, F.lit("!")) / n,
                repeats / n,
                F.log(F.size(F.array_distinct(words)) + 1.0) / F.log(n + 1.0),
                F.size(F.array_distinct(lines)) / F.size(lines),
                F.least(chars / n, F.lit(30.0)) / 10,
                F.log(n + 1.0) / 10]
    return (documents.withColumn("_body", F.btrim(F.coalesce("text", F.lit("")), F.lit(SPACES)))
            .withColumn("_words", F.split("_body", f"[{SPACES}]+"))
            .withColumn("_lines", F.split("_body", "\n+"))
            .withColumn("_n", F.size("_words"))
            .withColumn("_features", computed_once(F.array(*features)))
            .drop("_body", "_words", "_lines", "_n"))


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


@dataclass
class QualityModel:
    """Classifier weights, the intercept last."""

    weights: np.ndarray

    def chance(self) -> Column:
        """Chance that a text is good by its ``_features`` alone."""
        total = F.lit(float(self.weights[-1]))
        for k, weight in enumerate(self.weights[:-1]):
            total = total + float(weight) * F.col("_features")[k]
        return 1 / (1 + F.exp(-F.greatest(F.lit(-12.0), F.least(F.lit(12.0), total))))


def train(documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000, seed: int = 11) -> QualityModel:
    """Fit the classifier to ``labels`` (``doc_id``, ``quality`` 0 or 1; null is left out).

    At most ``max_labelled`` labels are used, chosen by a seeded hash. Without
    labels every text counts as even.
    """
    chosen = bounded_sample(labels.where(F.col("quality").isNotNull()), "doc_id", max_labelled, seed)
    chosen = chosen.select("doc_id", "quality").dropDuplicates(["doc_id"])
    rows = (with_features(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
            .select(F.col("_features").alias("x"), F.col("quality").cast("double").alias("y")).collect())
    if not rows:
        return QualityModel(np.zeros(len(FEATURES) + 1))
    return QualityModel(logistic.fit(np.array([r.x for r in rows]), np.array([r.y for r in rows]), ridge=0.05))


def _strength(groups: DataFrame, prior: Column) -> float:
    """Texts that the prior of a group is worth.

    Compares the spread of the groups' shares around their priors with what
    texts drawn at random would give. ``groups`` has ``n`` and ``good``.
    """
    share = F.col("good") / F.col("n")
    row = groups.where("n > 1").agg(
        F.sum(F.col("n") * (share - prior) ** 2).alias("spread"), F.sum("n").alias("texts"),
        F.sum(prior * (1 - prior)).alias("chance"), F.avg(prior * (1 - prior)).alias("variance")).first()
    if not row.texts:
        return 1.0
    beyond = max((row.spread - row.chance) / row.texts, 1e-6)
    return float(min(max(row.variance / beyond - 1, 1.0), 1e6))


def assess(documents: DataFrame, model: QualityModel, host: str = "source", path: str = "lang",
           keep_at: float = 0.5) -> DataFrame:
    """Add ``text_score``, ``site_score``, ``score`` and ``kept`` to every document.

    ``host`` and ``path`` name the columns of the site and its part; null is a
    site like any other. ``site_score`` is the expected share of good texts
    among the document's neighbours, itself left out; ``score`` the chance that
    the document is good; it is kept from ``keep_at`` on. A null text counts as
    empty. Rows, repeated ones included, and columns stay; columns of the names
    added are replaced.
    """
    paths = (with_features(documents.select(F.col(host).alias("_host"), F.col(path).alias("_path"), "text"))
             .select("_host", "_path", model.chance().alias("_p"))
             .groupBy("_host", "_path").agg(F.count("*").alias("n"), F.sum("_p").alias("good")).checkpoint())
    hosts = paths.groupBy("_host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    everything = hosts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    overall = (everything.good + 1) / (everything.n + 2) if everything.n else 0.5
    of_host = _strength(hosts, F.lit(overall))
    hosts = hosts.select("_host", ((F.col("good") + of_host * overall) / (F.col("n") + of_host)).alias("_host_share"))
    same_host = F.col("p._host").eqNullSafe(F.col("h._host"))
    sites = (paths.alias("p").join(hosts.alias("h"), same_host)
             .select("p._host", "p._path", F.col("n").alias("_n"), F.col("good").alias("_good"), "_host_share").checkpoint())
    of_path = _strength(sites.select(F.col("_n").alias("n"), F.col("_good").alias("good"), "_host_share"), F.col("_host_share"))
    sites = broadcast_if_small(sites)
    same_site = F.col("d._own_host").eqNullSafe(F.col("s._host")) & F.col("d._own_path").eqNullSafe(F.col("s._path"))
    others = ((F.col("_good") - F.col("text_score") + of_path * F.col("_host_share")) / (F.col("_n") - 1 + of_path))
    kept_columns = [c for c in documents.columns if c not in ("text_score", "site_score", "score", "kept")]
    shift = _logit(F.col("site_score")) - float(np.log(overall / (1 - overall)))
    rows = documents.select(F.struct(*kept_columns).alias("_row"), F.col(host).alias("_own_host"), F.col(path).alias("_own_path"), "text")
    return (with_features(rows).withColumn("text_score", model.chance()).alias("d").join(sites.alias("s"), same_site)
            .withColumn("site_score", F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), others)))
            .withColumn("score", 1 / (1 + F.exp(-(_logit(F.col("text_score")) + shift))))
            .withColumn("kept", F.col("score") >= keep_at)
            .select("_row.*", "text_score", "site_score", "score", "kept"))

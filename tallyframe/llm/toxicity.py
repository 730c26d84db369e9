"""Toxic spans by a linear-chain conditional random field over words.

Labels exist for documents only, so words are labelled from a distance: a word
of a toxic document counts as toxic if it, or its beginning, is far more common
in toxic documents than in others. The field smooths these word labels along
the text; its forward-backward marginals give the offending spans, and their
sum and maximum the document's score.

Only words with such evidence are visited one by one. Between two of them all
words look alike, and the field crosses the gap with a matrix power.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm import logistic
from tallyframe.llm.sampling import bounded_sample
from tallyframe.llm.words import NOT_WORD, Words, mix, word_chunks

PREFIX_BYTES = (4, 5, 6)


@dataclass
class ToxicityModel:
    """All that scoring needs; a few kilobytes."""

    features: np.ndarray      # sorted hashes of telling words and beginnings
    evidence: np.ndarray      # their log-odds for toxic documents
    emission: np.ndarray      # weight of the evidence, and bias, of the toxic label
    edges: np.ndarray         # potentials between the labels of neighbours
    calibration: np.ndarray   # from sum and maximum of marginals to a document's log-odds


def word_features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of every word and of its beginnings, each with the words' places."""
    yield np.arange(len(words.starts)), words.hashes
    for k, size in enumerate(PREFIX_BYTES, 1):
        at = np.flatnonzero(words.ends - words.starts >= size)
        yield at, mix(words.hash_spans(words.starts[at], words.starts[at] + size) + np.uint64(k))


def _lookup(keys: np.ndarray, sorted_keys: np.ndarray, screen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur among the sorted ones, and where there."""
    maybe = np.flatnonzero(screen[(keys >> np.uint64(48)).astype(np.intp)])
    at = np.minimum(np.searchsorted(sorted_keys, keys[maybe]), len(sorted_keys) - 1)
    hit = sorted_keys[at] == keys[maybe]
    return maybe[hit], at[hit]


def _screen(sorted_keys: np.ndarray) -> np.ndarray:
    screen = np.zeros(1 << 16, dtype=bool)
    screen[(sorted_keys >> np.uint64(48)).astype(np.intp)] = True
    return screen


def _telling_words(column: pa.Array, model: ToxicityModel) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
    """Per chunk: the places of the words with evidence, and the evidence."""
    screen = _screen(model.features)
    for words in word_chunks(column, lower=True, separators=NOT_WORD):
        evidence = np.zeros(len(words.starts))
        if len(model.features):
            for at, keys in word_features(words):
                hit, where = _lookup(keys, model.features, screen)
                np.maximum.at(evidence, at[hit], model.evidence[where])
        places = np.flatnonzero(evidence)
        yield words, places, evidence[places]


def marginals(lengths: np.ndarray, counts: np.ndarray, places: np.ndarray, evidence: np.ndarray,
              emission: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Chance of the toxic label for each word with evidence.

    ``lengths`` are the words of each text, ``counts`` those with evidence,
    ``places`` their positions within the text. All texts advance together.
    """
    weight, bias = emission
    plain = edges * np.array([1.0, np.exp(bias)])          # across a word without evidence
    values, vectors = np.linalg.eig(plain)
    values, vectors = np.real(values), np.real(vectors)
    inverse = np.linalg.inv(vectors)
    top = np.abs(values).max()

    def across(gap: np.ndarray) -> np.ndarray:
        """``plain`` to the power of each gap, up to a common factor."""
        return np.einsum("ij,gj,jk->gik", vectors, (values / top) ** gap[:, None], inverse)

    first = np.concatenate([[0], np.cumsum(counts)])
    toxic = np.exp(np.clip(weight * evidence + bias, -50, 50))
    local = np.column_stack([np.ones(len(toxic)), toxic])
    opening = np.zeros(len(places), dtype=bool)
    opening[first[:-1][counts > 0]] = True
    gaps = np.where(opening, places, np.concatenate([[0], places[:-1] + 1]) * -1 + places)
    step = across(gaps) @ edges                             # from the word before to this one
    forward, backward = np.zeros((len(places), 2)), np.zeros((len(places), 2))
    for k in range(int(counts.max(initial=0))):
        at = first[:-1][counts > k] + k
        before = np.where(opening[at][:, None], np.array([1.0, 0.0]), forward[at - 1])
        now = np.einsum("gi,gij->gj", before, step[at]) * local[at]
        forward[at] = now / now.sum(axis=1, keepdims=True)
        back = first[1:][counts > k] - 1 - k
        if k:
            now = np.einsum("gij,gj->gi", step[back + 1], local[back + 1] * backward[back + 1])
        else:
            now = across((lengths[counts > 0] - 1 - places[back])).sum(axis=2)
        backward[back] = now / now.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1)


def _document_evidence(rows: np.ndarray, n: int, chances: np.ndarray) -> np.ndarray:
    """Per text: how many words are toxic by expectation, in logs, and the surest one."""
    most = np.zeros(n)
    np.maximum.at(most, rows, chances)
    return np.column_stack([np.log1p(np.bincount(rows, chances, n)), most])


def _tag(words: Words, places: np.ndarray, evidence: np.ndarray, emission: np.ndarray,
         edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rows = words.rows()[places]
    first = np.concatenate([[0], np.cumsum(words.counts)])
    counts = np.bincount(rows, minlength=len(words.counts))
    return rows, marginals(words.counts, counts, places - first[rows], evidence, emission, edges)


def train(documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000, seed: int = 5) -> ToxicityModel:
    """Learn from labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null is left out). At
    most ``max_labelled`` labels are used, chosen by a seeded hash. A feature
    counts if it marks at least one in a hundred, and three, of the toxic
    texts; texts that begin their sorted word pairs alike, such as copies,
    count once. Without toxic labels nothing is telling, and every document
    gets the same low score.
    """
    chosen = bounded_sample(labels.where(F.col("toxic").isNotNull()), "doc_id", max_labelled, seed)
    chosen = chosen.select("doc_id", "toxic").dropDuplicates(["doc_id"])
    sample = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select(F.col("toxic").cast("int").alias("toxic"), "text").checkpoint())
    totals = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, other = totals.get(1, 0), totals.get(0, 0)

    def features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_chunks(batch.column(0), lower=True, separators=NOT_WORD):
                rows = words.rows()
                pairs = mix(words.hashes[:-1] * np.uint64(3) + words.hashes[1:])
                kind = np.full(len(words.counts), np.iinfo(np.uint64).max, dtype=np.uint64)
                np.minimum.at(kind, rows[:-1][rows[:-1] == rows[1:]], pairs[rows[:-1] == rows[1:]])
                for at, keys in word_features(words):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.view(np.int64)), pa.array(kind[rows[at]].view(np.int64))], names=["feature", "kind"])

    kinds = (sample.where("toxic = 1").select("text").mapInArrow(features_of, "feature long, kind long")
             .distinct().groupBy("feature").count()
             .where(F.col("count") >= max(3, toxic // 100)).select("feature").collect())
    keys = np.sort(np.array([r.feature for r in kinds], dtype=np.int64).view(np.uint64))

    def texts_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        screen = _screen(keys)
        for batch in batches:
            label = batch.column(0).to_numpy()
            for words in word_chunks(batch.column(1), lower=True, separators=NOT_WORD):
                rows, found = words.rows(), []
                for at, hashes in word_features(words):
                    hit, where = _lookup(hashes, keys, screen)
                    found.append(where * len(words.counts) + rows[at[hit]])
                found = np.unique(np.concatenate(found))
                where, row = np.divmod(found, len(words.counts))
                counts = np.bincount(where * 2 + label[words.first + row], minlength=2 * len(keys)).reshape(-1, 2)
                some = np.flatnonzero(counts.any(axis=1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(some), pa.array(counts[some, 0]), pa.array(counts[some, 1])], names=["place", "other", "toxic"])

    model = ToxicityModel(keys[:0], np.zeros(0), np.array([0.0, -5.0]), np.ones((2, 2)), np.zeros(3))
    if len(keys):
        counted = (sample.select("toxic", "text").mapInArrow(texts_with, "place long, other long, toxic long")
                   .groupBy("place").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).collect())
        place, n_other, n_toxic = np.array([(r.place, r.other, r.toxic) for r in counted], dtype=np.int64).T
        odds = np.log((n_toxic + 0.5) / (toxic + 1)) - np.log((n_other + 0.5) / (other + 1))
        telling = odds > 3.5
        order = np.argsort(place[telling])
        model.features, model.evidence = keys[place[telling][order]], odds[telling][order]
    return _fit_field(sample, model)


def _fit_field(sample: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Fit emission, edges and calibration on the sample's words with evidence."""

    def evidence_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column(0)
            for words, places, evidence in _telling_words(batch.column(1), model):
                rows = words.rows()[places]
                first = np.concatenate([[0], np.cumsum(words.counts)])
                cut = np.searchsorted(rows, np.arange(len(words.counts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [label.slice(words.first, len(words.counts)), pa.array(words.counts),
                     pa.ListArray.from_arrays(cut, pa.array(places - first[rows])),
                     pa.ListArray.from_arrays(cut, pa.array(evidence))],
                    names=["toxic", "n", "places", "evidence"])

    rows = sample.select("toxic", "text").mapInArrow(
        evidence_of, "toxic int, n long, places array<long>, evidence array<double>").collect()
    label = np.array([r.toxic for r in rows], dtype=float)
    lengths = np.array([r.n for r in rows], dtype=np.int64)
    counts = np.array([len(r.places) for r in rows], dtype=np.int64)
    places = np.array([p for r in rows for p in r.places], dtype=np.int64)
    evidence = np.array([e for r in rows for e in r.evidence])
    owner = np.repeat(np.arange(len(rows)), counts)
    if len(places):
        # a word with evidence is toxic in a toxic text and plain in another; words without are plain
        tags = label[owner]
        plain = max(float(lengths.sum() - counts.sum()), 1.0)
        near = (owner[1:] == owner[:-1]) & (places[1:] == places[:-1] + 1)
        pairs = np.ones((2, 2))
        pairs[1, 1] += float((near & (tags[1:] > 0) & (tags[:-1] > 0)).sum())
        pairs[1, 0] += float(tags.sum()) - pairs[1, 1] + 1
        pairs[0, 1] += float(tags.sum()) - pairs[1, 1] + 1
        pairs[0, 0] += plain
        shares = pairs / pairs.sum()
        model.edges = shares / np.outer(shares.sum(axis=1), shares.sum(axis=0))
        model.edges = np.clip(model.edges, 0.1, 10) / np.clip(model.edges[0, 0], 0.1, 10)
        model.emission = logistic.fit(np.append(evidence, 0.0)[:, None], np.append(tags, 0.0),
                                      counts=np.append(np.ones(len(tags)), plain))
        chances = marginals(lengths, counts, places, evidence, model.emission, model.edges)
    else:
        chances = np.zeros(0)
    model.calibration = logistic.fit(_document_evidence(owner, len(rows), chances), label, ridge=0.1)
    return model


def score(documents: DataFrame, model: ToxicityModel, span_at: float = 0.5) -> DataFrame:
    """Score every text: ``doc_id``, ``score`` from 0 to 1, and ``spans``.

    ``spans`` are the words whose chance of being toxic is at least
    ``span_at``, as code point offsets, the end exclusive. A null or empty
    text has no spans and the score of a text without evidence. Repeated rows
    are scored alike.
    """
    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, places, evidence in _telling_words(batch.column(1), model):
                n = len(words.counts)
                rows, chances = _tag(words, places, evidence, model.emission, model.edges)
                scores = logistic.predict(_document_evidence(rows, n, chances), model.calibration)
                sure = chances >= span_at
                spans: list[list[dict]] = [[] for _ in range(n)]
                for row, place in zip(rows[sure], places[sure]):
                    begin = words.data[words.bounds[row]:words.starts[place]]
                    word = words.data[words.starts[place]:words.ends[place]]
                    start = int(((begin & 0xC0) != 0x80).sum())
                    spans[row].append({"start": start, "end": start + int(((word & 0xC0) != 0x80).sum())})
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.first, n), pa.array(scores),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                    names=["doc_id", "score", "spans"])

    return documents.select("doc_id", "text").mapInArrow(
        tag, "doc_id long, score double, spans array<struct<start: int, end: int>>")

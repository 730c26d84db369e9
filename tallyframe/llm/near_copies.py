"""Near copies by order-preserving MinHash, checked by banded alignment.

A text is seen as runs of three words, each labelled with how often it occurred
before in the text. A sketch takes the few labelled runs with the smallest
hashes and keeps them in text order, so two texts share it only if they hold
the same runs in the same order: this follows edit similarity, not mere overlap
of vocabulary. Short runs survive scattered changes: with every fifth word
replaced at random, two texts still have a third of theirs in common, and 48
sketches miss such a pair about once in 400. Texts that share a sketch are
compared word by word.

Equal texts are put together first and take part as one. Then each text is
compared with the most central text of its groups, those that share a sketch.
Copies of one text that were each changed in other places are often too far from
each other but close to that text; it shares sketches with most of them, and
that makes it the central one. Large groups are divided by size for this, so a
text that is little more than a common passage is not lost among the longer ones
with it.

What is still apart is settled without a limit. In a group of a few texts all
pairs in different classes are compared. In a large one only those pairs are
that can be similar at all: two similar texts have most words in common, so
they share some even among the rarest of each. Texts that have no more than a
common passage in common share none of these, so they cost no comparison,
however many they are. Tasks find and compare these pairs where they have the
texts at hand, and give back only the links that join classes, so the tables
between steps grow with the number of texts and not with that of pairs.

The words of all texts are written once, as numbers, to the shared folder. A
comparison reads those of its two texts from there; no text is sent around.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.alignment import similar
from tallyframe.llm.components import components
from tallyframe.llm.shared_arrays import ArrayWriter, free_finished_steps, new_folder, read_slice
from tallyframe.llm.words import Words, mix, word_chunks
from tallyframe.operators.joins import broadcast_if_small

RUN = 3
FEW = 8             # texts of a group in which all pairs are compared
SPARE = 4           # rare words that similar texts must share beyond the first
TOGETHER = 1_000_000    # words of the texts that a task compares with each other, about
PAIRS = 2000        # compared in a task, about
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MOST = np.uint64(0xFFFFFFFFFFFFFFFF)


def document_key() -> Column:
    """``doc_id``, or for a row without one a negative number made from its text."""
    return F.coalesce("doc_id", -F.abs(F.shiftright(F.xxhash64("text"), 1)) - 1)


def _labelled_runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of three words with their occurrence numbers, and how many each text has."""
    counts = np.maximum(words.counts - RUN + 1, 0)
    n = max(len(words.hashes) - RUN + 1, 0)
    runs = np.zeros(n, dtype=np.uint64)
    for k in range(RUN):
        runs = (runs + words.hashes[k:k + n]) * _STEP
    ends = np.cumsum(words.counts)
    row = words.rows()[:n]
    inside = np.arange(n) + RUN <= ends[row]
    runs, row = mix(runs[inside]), row[inside]
    order = np.argsort(runs, kind="stable")
    again = (runs[order][1:] == runs[order][:-1]) & (row[order][1:] == row[order][:-1])
    place = np.arange(len(runs))
    start = np.maximum.accumulate(np.where(np.concatenate([[True], ~again])[:len(runs)], place, 0))
    number = np.empty(len(runs), dtype=np.uint64)
    number[order] = (place - start).astype(np.uint64)
    return mix(runs + number * _STEP), counts


def sketch_texts(words: Words, sketches: int) -> tuple[np.ndarray, np.ndarray]:
    """Sketches of the texts with at least three words, a row each, and these texts' places."""
    runs, counts = _labelled_runs(words)
    texts = np.flatnonzero(counts)
    found = np.zeros((len(texts), sketches), dtype=np.uint64)
    if not len(texts):
        return found, texts
    sizes = counts[texts]
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    owner = np.repeat(np.arange(len(texts)), sizes)
    for j in range(sketches):
        salt = mix(np.array([j + 1], dtype=np.uint64))
        values = (runs ^ salt) * (salt | np.uint64(1))
        values ^= values >> np.uint64(32)
        first = np.minimum.reduceat(values, starts)
        at_first = values == first[owner]
        place = starts + 0
        hits = np.flatnonzero(at_first)
        place[owner[hits][::-1]] = hits[::-1]
        values[at_first] = _MOST
        second = np.minimum.reduceat(values, starts)
        hits = np.flatnonzero(values == second[owner])
        other = place.copy()
        other[owner[hits][::-1]] = hits[::-1]
        early, late = np.minimum(place, other), np.maximum(place, other)
        found[:, j] = mix(runs[early] * _STEP + runs[late] + salt)
    return found, texts


def _sketch_table(documents: DataFrame, sketches: int, folder: str) -> DataFrame:
    """Sketches, content digest and size of every text, and where its words were written."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ArrayWriter(folder) as out:
            for batch in batches:
                for words in word_chunks(batch.column(1)):
                    n = len(words.counts)
                    found, texts = sketch_texts(words, sketches)
                    sizes = np.zeros(n + 1, dtype=np.int32)
                    sizes[texts + 1] = sketches
                    digests = [hashlib.blake2b(words.data[a:b], digest_size=16).digest()
                               for a, b in zip(words.bounds[:-1], words.bounds[1:])]
                    start = out.append(words.hashes.astype(np.uint32))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(words.first, n), pa.array(digests, pa.binary()),
                         pa.array(words.counts.astype(np.int32)), pa.array([out.name] * n, pa.string()),
                         pa.array(start + np.cumsum(words.counts) - words.counts, pa.int64()),
                         pa.ListArray.from_arrays(np.cumsum(sizes, dtype=np.int32), pa.array(found.ravel().view(np.int64)))],
                        names=["doc_id", "content", "size", "file", "start", "sketches"])

    return documents.mapInArrow(run, "doc_id long, content binary, size int, file string, start long, sketches array<long>")


def _checked(pairs: DataFrame, texts: DataFrame, folder: str, threshold: float) -> DataFrame:
    """Those of the pairs (a, b) whose texts are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, 500) for whole in batches for k in range(0, whole.num_rows, 500)):
            left, right = ([read_slice(f"{folder}/{w['file']}", np.uint32, w["start"], w["size"]) for w in batch.column(k).to_pylist()]
                           for k in (2, 3))
            yield batch.select([0, 1]).filter(pa.array(similar(left, right, threshold), pa.bool_()))

    place = F.struct("file", "start", "size")
    one = texts.select(F.col("doc_id").alias("a"), place.alias("words_a"))
    other = texts.select(F.col("doc_id").alias("b"), place.alias("words_b"))
    tasks = max(pairs.count() // PAIRS, pairs.sparkSession.sparkContext.defaultParallelism)
    return (one.join(broadcast_if_small(pairs), "a").join(other, "b").select("a", "b", "words_a", "words_b").repartition(tasks)
            .mapInArrow(run, "a long, b long"))


def _undecided(members: DataFrame, joined: DataFrame) -> DataFrame:
    """Members of the groups whose texts are in different classes, with their texts' ``class``."""
    placed = (members.join(broadcast_if_small(joined), F.col("doc_id") == F.col("node"), "left")
              .select("sketch", "doc_id", "size", "few", F.coalesce("component", "doc_id").alias("class")))
    groups = placed.groupBy("sketch").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    return placed.join(groups.select("sketch"), "sketch", "left_semi")


def _band(threshold: float) -> Column:
    """A number of the text's size; similar texts have the same or neighbouring ones."""
    return F.floor(F.log("size") / -math.log(min(threshold, 0.99)))


def _alike_in_size(threshold: float) -> Column:
    """Whether the texts of ``x`` and ``y`` are near enough in length to be similar."""
    longer, shorter = F.greatest("x.size", "y.size"), F.least("x.size", "y.size")
    return longer - shorter <= longer * (1 - threshold) + 1e-6


def numbered(words: np.ndarray) -> np.ndarray:
    """The words of a text, each with how often it occurred before, in one number that no other word has."""
    words = np.sort(words).astype(np.uint64)
    return (words << np.uint64(32) | (np.arange(len(words)) - np.searchsorted(words, words)).astype(np.uint64)).view(np.int64)


def rarest(words: np.ndarray, common: np.ndarray, counts: np.ndarray, threshold: float) -> np.ndarray:
    """So many of a text's rarest numbered words that similar texts share ``SPARE + 1`` of theirs, or all they must.

    ``common`` holds the words that are not rare, in order, and ``counts`` how
    often they occur. These only decide which words come first. As all texts
    keep to the same order, no similar pair is lost whatever the counts are.
    """
    words = numbered(words)
    often = np.zeros(len(words), dtype=np.int64)
    if len(common):
        place = np.minimum(np.searchsorted(common, words), len(common) - 1)
        often = np.where(common[place] == words, counts[place], 0)
    return words[np.lexsort((words, often))][:len(words) - math.ceil(threshold * len(words) - 1e-6) + 1 + SPARE]


def _shared_words(rare: list[np.ndarray], label: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each text the earlier ones with which it shares rare words while their labels differ, and how many."""
    sizes = np.array([len(r) for r in rare])
    _, word = np.unique(np.concatenate(rare), return_inverse=True)
    order = np.argsort(word, kind="stable")
    holders = np.repeat(np.arange(len(rare)), sizes)[order]
    first = np.concatenate([[0], np.cumsum(np.bincount(word))])
    ends = np.cumsum(sizes)
    for k in range(1, len(rare)):
        own = word[ends[k] - sizes[k]:ends[k]]
        shared = np.bincount(np.concatenate([holders[first[w]:first[w + 1]] for w in own]), minlength=k)[:k]
        others = np.flatnonzero(shared)
        others = others[label[others] != label[k]]
        yield k, others, shared[others]


def links_between(words: list[np.ndarray], label: np.ndarray, comparable: Callable[[int, np.ndarray], np.ndarray],
                  threshold: float) -> list[tuple[int, int]]:
    """Links that join all similar texts whose labels differ, as pairs of places.

    ``comparable`` tells with which of some other texts a text is to be
    compared. Each text is aligned with the one that shares most rare words
    first, and a pair that other links have joined already is not aligned.
    """
    label, links, waiting = label.copy(), [], []
    names = [numbered(w) for w in words]
    common, counts = np.unique(np.concatenate(names), return_counts=True)
    rare = [rarest(w, common, counts, threshold) for w in words]
    size = np.array([len(w) for w in words])

    def settle() -> None:
        pairs = np.concatenate(waiting)
        waiting.clear()
        pairs = pairs[np.argsort(pairs[:, 2], kind="stable")]
        for part in (pairs[k:k + 500] for k in range(0, len(pairs), 500)):
            part = [(i, j) for i, j, _ in part[label[part[:, 0]] != label[part[:, 1]]]
                    if len(np.intersect1d(names[i], names[j], assume_unique=True)) >= threshold * max(size[i], size[j]) - 1e-6]
            found = similar([words[i] for i, _ in part], [words[j] for _, j in part], threshold) if part else []
            for i, j in (pair for pair, same in zip(part, found) if same):
                if label[i] != label[j]:
                    links.append((i, j))
                    label[label == label[i]] = label[j]

    for k, others, shared in _shared_words(rare, label):
        longer = np.maximum(size[others], size[k])
        enough = (shared >= np.minimum(SPARE + 1, np.ceil(longer * threshold - 1e-6))) & comparable(k, others)
        enough &= np.abs(size[others] - size[k]) <= longer * (1 - threshold) + 1e-6
        nearest = others[enough][np.argsort(-shared[enough], kind="stable")]
        waiting.append(np.stack([np.full(len(nearest), k), nearest, np.arange(len(nearest))], axis=1))
        if k % 500 == 0 or k == len(words) - 1:
            settle()
    return links


def _links_in_large(texts: DataFrame, folder: str, threshold: float) -> DataFrame:
    """Links (a, b) that join all similar texts of different classes.

    Similar texts are in the same band of sizes or in neighbouring ones. A task
    compares the texts of a band with each other and with those of the band
    below. Where these are too many for a task they are dealt into blocks, and
    a task compares two of them.
    """
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        here, ids, classes, own, block = (table.column(c).to_numpy() for c in ("band", "doc_id", "class", "own", "block"))
        links = []
        if (classes != classes[0]).any() and (own == here).any():
            words = [read_slice(f"{folder}/{file}", np.uint32, start, size)
                     for file, start, size in zip(*(table.column(c).to_pylist() for c in ("file", "start", "size")))]
            two = table.column("low")[0] != table.column("high")[0]
            links = links_between(words, classes, lambda k, others: ((own[others] == here[0]) | (own[k] == here[0]))
                                  & (~np.bool_(two) | (block[others] != block[k])), threshold)
        a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    texts = (texts.withColumn("own", _band(threshold)).withColumn("band", F.explode(F.array("own", F.col("own") + 1))))
    blocks = texts.groupBy("band").agg(F.ceil(F.sum("size") / TOGETHER).alias("blocks"))
    dealt = (texts.join(F.broadcast(blocks), "band").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    return dealt.groupBy("band", "low", "high").applyInArrow(run, "a long, b long")


def _close(members: DataFrame, threshold: float) -> DataFrame:
    """All pairs (a, b) of texts that share a small group and are in different classes."""
    few = members.where("few")
    return (few.alias("x").join(few.alias("y"), F.expr("x.sketch = y.sketch and x.doc_id > y.doc_id and x.class <> y.class") & _alike_in_size(threshold))
            .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct())


def _groups(members: DataFrame) -> DataFrame:
    """Sketches of several texts, with the smallest id, the number of texts and whether they are few."""
    return (members.groupBy("sketch").agg(F.min("doc_id").alias("low"), F.count("*").alias("texts")).where("texts > 1")
            .select("sketch", "low", "texts", (F.col("texts") <= FEW).alias("few")))


def _first_pairs(members: DataFrame) -> DataFrame:
    """Each text ``a`` with ``b``, the leader that most of its groups have in common.

    A small group is led by its smallest id, a large one by its most central
    text: the one that shares sketches with the most texts.
    """
    large = members.where(~F.col("few"))
    central = large.groupBy("doc_id").agg(F.sum("texts").alias("central"))
    leaders = (large.select("sketch", "doc_id").join(central, "doc_id")
               .groupBy("sketch").agg(F.min(F.struct(-F.col("central"), "doc_id"))["doc_id"].alias("leader")))
    return (members.select("sketch", "doc_id", "low").join(leaders, "sketch", "left")
            .select(F.col("doc_id").alias("a"), F.coalesce("leader", "low").alias("b")).where("a <> b")
            .groupBy("a").agg(F.mode("b", True).alias("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def classes(documents: DataFrame, threshold: float = 0.8, sketches: int = 48) -> DataFrame:
    """Put every document in a class with its copies and near copies.

    Returns a row for each row: ``doc_id`` and ``class_id``, the smallest
    ``doc_id`` of the class. Two texts are near copies if a share of at most
    ``1 - threshold`` of the longer one's words must be changed to make them
    equal; a class holds all texts that a chain of near copies joins. Texts
    under three words are joined only with equal ones. A null text counts as
    empty, and empty texts as equal. A row without ``doc_id`` gets a negative
    key made from its text.
    """
    folder = new_folder(documents.sparkSession, "words-to-compare")
    table = _sketch_table(documents.select(document_key().alias("doc_id"), "text"), sketches, folder).checkpoint()
    equal = table.groupBy("content").agg(F.min("doc_id").alias("first"))
    distinct = (table.join(equal.select("content", F.col("first").alias("doc_id")), ["content", "doc_id"])
                .dropDuplicates(["content", "doc_id"]))
    texts = distinct.select("doc_id", "size", "file", "start")
    members = distinct.select("doc_id", "size", F.explode("sketches").alias("sketch"))
    band = _band(threshold)
    by_size = F.array(F.xxhash64("sketch", band), F.xxhash64("sketch", band + 1))
    members = (members.join(_groups(members), "sketch")
               .select("doc_id", "size", F.explode(F.when(F.col("few"), F.array("sketch")).otherwise(by_size)).alias("sketch")))
    members = members.checkpoint()
    members = members.join(_groups(members), "sketch").withColumn("class", F.col("doc_id")).checkpoint()
    free_finished_steps(documents.sparkSession)
    # one comparison for each text settles most classes; a pair within one class needs none
    tried = _first_pairs(members).checkpoint()
    joined = components(_checked(tried, texts, folder, threshold).checkpoint()).checkpoint()
    undecided = _undecided(members, joined).checkpoint()
    links = _checked(_close(undecided, threshold).join(tried, ["a", "b"], "left_anti").checkpoint(), texts, folder, threshold)
    large = texts.join(undecided.where("not few").select("doc_id", "class").distinct(), "doc_id")
    links = links.union(_links_in_large(large.checkpoint(), folder, threshold))
    joined = components(joined.toDF("a", "b").union(links)).checkpoint()
    free_finished_steps(documents.sparkSession)
    found = (equal.join(joined, F.col("first") == F.col("node"), "left")
             .select("content", F.coalesce("component", "first").alias("class_id")))
    return table.select("doc_id", "content").join(found, "content").select("doc_id", "class_id")


def without_near_copies(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Keep one document of each class, the one with the smallest id, and all columns."""
    firsts = classes(documents, threshold).where("doc_id = class_id").select(F.col("doc_id").alias("key")).distinct()
    rows = documents.select(document_key().alias("key"), F.struct("*").alias("row"))
    return rows.join(firsts, "key", "left_semi").dropDuplicates(["key"]).select("row.*")

"""Interpolated modified Kneser-Ney bigram model over a corpus of any size.

Spark counts words and word pairs; each shard of the counts becomes a sorted
array in the shared folder. Scoring tasks map these arrays into memory and look
up a whole batch of texts at a time. Nothing is pruned, and nothing but the
list of files passes through the driver.

A text is the words that white space parts, and an end. The end also serves as
the word before the first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.shared_arrays import new_folder, open_array, write_array
from tallyframe.llm.words import mix, word_chunks

END = np.int64(1)                 # stands for the end among the word hashes
HELD_TOKENS = 4_000_000           # a task sums up its counts whenever it has seen so many tokens
STATS = 5                         # of each word: see _context_stats


@dataclass
class Shards:
    """Sorted keys with counts, dealt by the leading bits of the key's hash."""

    bits: int
    keys: list[str | None]
    counts: list[str | None]
    sizes: np.ndarray
    total: int
    counts_of_counts: np.ndarray   # how many keys occur once, twice, three and four times
    starts: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])

    def find(self, keys: np.ndarray, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For sorted keys and their shards: each one's rank over all shards (-1: absent) and its count."""
        ranks, counts = np.full(len(keys), -1, dtype=np.int64), np.zeros(len(keys), dtype=np.int64)
        order = np.argsort(shard.astype(np.uint16), kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(len(self.keys) + 1))
        for s in np.flatnonzero(np.diff(cuts)):
            if self.keys[s] is None:
                continue
            at, own = order[cuts[s]:cuts[s + 1]], open_array(self.keys[s], np.int64)
            place = np.minimum(np.searchsorted(own, keys[at]), len(own) - 1)
            hit = own[place] == keys[at]
            ranks[at[hit]] = self.starts[s] + place[hit]
            counts[at[hit]] = read_counts(self.counts[s], len(own))[place[hit]]
        return ranks, counts


def write_counts(folder: str, counts: np.ndarray) -> str:
    """Write counts with 32 bits each, or with 64 if one of them needs more, and return the address."""
    return write_array(folder, counts.astype(np.uint32 if counts.max(initial=0) < 2**32 else np.int64))


def read_counts(uri: str, size: int) -> np.ndarray:
    """The ``size`` counts that :func:`write_counts` stored at an address."""
    stored = open_array(uri, np.uint8)
    return stored.view(np.uint32 if len(stored) == 4 * size else np.int64)


def _shard_of(keys: np.ndarray, bits: int) -> np.ndarray:
    if not bits:
        return np.zeros(len(keys), dtype=np.int64)
    return (mix(keys.view(np.uint64)) >> np.uint64(64 - bits)).astype(np.int64)


def _token_hashes(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per chunk of texts: its first row, its token hashes with the ends, and each text's tokens."""
    for words in word_chunks(column, lower=True):
        tokens = np.insert(words.hashes.view(np.int64), np.cumsum(words.counts), END)
        yield words.first, tokens, words.counts + 1


def _count_keys(texts: DataFrame, keys_of: Callable[[np.ndarray], np.ndarray], bits: int, folder: str) -> Shards:
    """Count the keys that ``keys_of`` makes of the token hashes and store them by shard."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for _, tokens, _ in _token_hashes(batch.column(0)):
                held.append(keys_of(tokens))
                if sum(map(len, held)) >= HELD_TOKENS:
                    yield from summed(held)
                    held = []
        yield from summed(held)

    def summed(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if held:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            for k in range(0, len(keys), 100_000):
                part = keys[k:k + 100_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_shard_of(part, bits).astype(np.int32)), pa.array(part), pa.array(counts[k:k + 100_000])],
                    names=["shard", "key", "n"])

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, keys, n in _by_shard(batches):
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            sums = np.add.reduceat(n, first)
            yield pa.RecordBatch.from_pylist([{
                "shard": shard, "keys": write_array(folder, keys[first]),
                "counts": write_counts(folder, sums),
                "size": len(first), "total": int(sums.sum()),
                "often": [int((sums == k).sum()) for k in (1, 2, 3, 4)]}], schema=manifest)

    manifest = pa.schema([("shard", pa.int32()), ("keys", pa.string()), ("counts", pa.string()),
                          ("size", pa.int64()), ("total", pa.int64()), ("often", pa.list_(pa.int64()))])
    rows = (texts.mapInArrow(count, "shard int, key long, n long")
            .repartitionById(1 << bits, "shard").sortWithinPartitions("shard", "key")
            .mapInArrow(store, "shard int, keys string, counts string, size long, total long, often array<long>")
            .collect())
    shards = {r.shard: r for r in rows}
    some = [shards.get(s) for s in range(1 << bits)]
    return Shards(bits, [r and r["keys"] for r in some], [r and r["counts"] for r in some],
                  np.array([r["size"] if r else 0 for r in some]), sum(r["total"] for r in rows),
                  np.sum([r["often"] for r in rows] or [[0] * 4], axis=0))


def _by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows sorted by their first column, put together for each of its values."""
    held: list[list[np.ndarray]] = []
    shard = None
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        cuts = np.flatnonzero(np.diff(columns[0])) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if end > start:
                if shard is not None and columns[0][start] != shard:
                    yield (shard, *(np.concatenate(c) for c in zip(*held)))
                    held = []
                shard = int(columns[0][start])
                held.append([c[start:end].copy() for c in columns[1:]])
    if held:
        yield (shard, *(np.concatenate(c) for c in zip(*held)))


def _discounts(often: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and 3 or more, from how many keys occur once to four times."""
    one, two, three, four = (max(float(n), 1.0) for n in often)
    y = one / (one + 2 * two)
    raw = [0.0, 1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three]
    return np.array([0.0, *(min(max(d, 0.1), k - 0.1) for k, d in enumerate(raw[1:], 1))])


@dataclass
class LanguageModel:
    """Addresses and totals of a trained model; the counts stay in the shared folder."""

    words: Shards
    pairs: Shards
    stats: list[str | None]         # per shard of words
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    unseen_share: float             # probability that the discounts leave for the uniform distribution

    def ids(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words (-1: not seen in training) and their counts."""
        keys, back = np.unique(hashes, return_inverse=True)
        ranks, counts = self.words.find(keys, _shard_of(keys, self.words.bits))
        return ranks[back], counts[back]

    def word_stats(self, ids: np.ndarray) -> np.ndarray:
        """Rows of :func:`_context_stats` for ids of known words."""
        found = np.zeros((len(ids), STATS))
        shard = np.searchsorted(self.words.starts, ids, side="right") - 1
        for s in np.unique(shard):
            at = np.flatnonzero(shard == s)
            if self.stats[s] is not None:
                found[at] = open_array(self.stats[s], np.int64, STATS)[ids[at] - self.words.starts[s]]
        return found

    def log10(self, ids: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Log-probabilities of words given the word before; -1 is any unknown word."""
        known, back = np.unique(np.concatenate([ids, before]), return_inverse=True)
        stats = np.zeros((len(known), STATS))
        stats[known >= 0] = self.word_stats(known[known >= 0])
        word, context = stats[back[:len(ids)]], stats[back[len(ids):]]
        follows = word[:, 4]
        lower = ((follows - self.word_discounts[np.minimum(follows, 3).astype(int)]) / max(len_pairs(self.pairs), 1)
                 + self.unseen_share / (self.words.starts[-1] + 1))
        keys, back = np.unique(_pair_keys(before, ids), return_inverse=True)
        _, counts = self.pairs.find(keys, _shard_of(keys, self.pairs.bits))
        counts = counts[back]
        total = np.maximum(context[:, 0], 1)
        seen = context[:, 0] > 0
        higher = (counts - self.pair_discounts[np.minimum(counts, 3)]) / total
        left = context[:, 1:4] @ self.pair_discounts[1:] / total
        return np.log10(np.where(seen, higher + left * lower, lower))


def len_pairs(pairs: Shards) -> int:
    """Number of different pairs."""
    return int(pairs.starts[-1])


def _pair_keys(before: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """One key for two ids; a pair with an unknown word gets one that no known pair has."""
    return np.where((before < 0) | (ids < 0), np.int64(-1), (before << np.int64(32)) | ids)


def _context_stats(words: Shards, pairs: Shards, documents: DataFrame, folder: str) -> tuple[list[str | None], np.ndarray]:
    """For every word, in id order: how often it precedes another; how many words follow it once,
    twice, and more often; and how many different words it follows. Returns the arrays' addresses and
    how many words follow one, two, three and four others.
    """
    spark = documents.sparkSession
    files = spark.createDataFrame([(s, k, c) for s, (k, c) in enumerate(zip(pairs.keys, pairs.counts)) if k],
                                  "shard int, keys string, counts string")

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys_at, counts_at in zip(*(c.to_pylist() for c in batch.columns[1:])):
                keys = open_array(keys_at, np.int64)
                n = read_counts(counts_at, len(keys)).astype(np.int64)
                before = keys >> np.int64(32)
                first = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
                values = [n, n == 1, n == 2, n >= 3]
                yield from rows(before[first], *(np.add.reduceat(v.astype(np.int64), first) for v in values), None)
                after, follows = np.unique(keys & np.int64(2**32 - 1), return_counts=True)
                yield from rows(after, None, None, None, None, follows)

    def rows(ids: np.ndarray, *values: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        shard = (np.searchsorted(words.starts, ids, side="right") - 1).astype(np.int32)
        columns = [shard, ids, *(np.zeros(len(ids), np.int64) if v is None else v for v in values)]
        for k in range(0, len(ids), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(c[k:k + 100_000]) for c in columns], names=names)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, shard = np.zeros((0, STATS), np.int64), -1
        for batch in batches:
            columns = [c.to_numpy() for c in batch.columns]
            for s in np.unique(columns[0]):
                if s != shard:
                    yield from written(shard, held)
                    held, shard = np.zeros((int(words.sizes[s]), STATS), np.int64), int(s)
                at = columns[0] == s
                for k in range(STATS):
                    np.add.at(held[:, k], columns[1][at] - words.starts[s], columns[2 + k][at])
        yield from written(shard, held)

    def written(shard: int, held: np.ndarray) -> Iterator[pa.RecordBatch]:
        if shard >= 0:
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([write_array(folder, held)]),
                 pa.array([[int((held[:, 4] == k).sum()) for k in (1, 2, 3, 4)]])], names=["shard", "uri", "often"])

    names = ["shard", "id", "total", "once", "twice", "more", "follows"]
    schema = "shard int, " + ", ".join(f"{n} long" for n in names[1:])
    found = (files.repartitionById(1 << pairs.bits, "shard").mapInArrow(part, schema)
             .repartitionById(1 << words.bits, "shard").sortWithinPartitions("shard")
             .mapInArrow(store, "shard int, uri string, often array<long>").collect())
    where = {r.shard: r.uri for r in found}
    return ([where.get(s) for s in range(1 << words.bits)],
            np.sum([r.often for r in found] or [[0] * 4], axis=0))


def train(documents: DataFrame) -> LanguageModel:
    """Count a model over all texts of ``documents``; a null text is an empty one.

    Works for up to two thousand million different words and raises an error
    beyond. The number of shards follows ``spark.sql.shuffle.partitions``.
    """
    spark = documents.sparkSession
    folder = new_folder(spark, "language-model")
    bits = min(int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length(), 14)
    texts = documents.select("text")
    words = _count_keys(texts, lambda tokens: tokens, bits, folder)
    if words.starts[-1] >= 2**31:
        raise ValueError(f"{words.starts[-1]} different words are more than a pair of ids in 64 bits can tell apart")
    lookup = LanguageModel(words, words, [], np.zeros(4), np.zeros(4), 1.0)

    def pairs_of(tokens: np.ndarray) -> np.ndarray:
        ids, _ = lookup.ids(tokens)
        end = ids[-1]
        return _pair_keys(np.concatenate([[end], ids[:-1]]), ids)

    pairs = _count_keys(texts, pairs_of, bits, folder)
    stats, often = _context_stats(words, pairs, documents, folder)
    word_discounts = _discounts(often)
    different, shares = max(len_pairs(pairs), 1), np.zeros(4)
    shares[1:3] = often[:2]
    shares[3] = words.starts[-1] - often[:2].sum()
    left = float(shares @ word_discounts) / different if len_pairs(pairs) else 1.0
    return LanguageModel(words, pairs, stats, _discounts(pairs.counts_of_counts), word_discounts, left)


def score(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Score every text with the model.

    Returns ``doc_id``, ``n_tokens`` (the end included), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (log10 probability by
    word counts with one added), ``score`` (the model's) and ``perplexity``. A
    null or empty text is its end alone. Without training texts every word is
    unknown and the model is uniform.
    """
    total, different = model.words.total, int(model.words.starts[-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, tokens, lengths in _token_hashes(batch.column(1)):
                ids, counts = model.ids(tokens)
                starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
                before = np.concatenate([ids[-1:], ids[:-1]])
                base = np.log10((counts + 1) / (total + different + 1))
                sums = [np.add.reduceat(v, starts) for v in
                        ((ids >= 0).astype(np.int64), base, model.log10(ids, before))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(lengths)), *map(pa.array, (lengths, *sums)),
                     pa.array(10 ** -np.maximum(sums[2] / lengths, -300))],
                    names=["doc_id", "n_tokens", "n_known", "base_score", "score", "perplexity"])

    return (documents.select("doc_id", "text")
            .mapInArrow(run, "doc_id long, n_tokens long, n_known long, base_score double, score double, perplexity double")
            .withColumn("train_tokens", F.lit(total).cast("long")))

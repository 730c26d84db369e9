"""The model against the same formulas over plain dictionaries."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyframe.llm.language_model import Shards, read_counts, score, train, write_counts
from tallyframe.llm.shared_arrays import write_array

END = None


def tokens(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", folded), END]


def discounts(counts):
    one, two, three, four = (max(sum(c == k for c in counts), 1) for k in (1, 2, 3, 4))
    y = one / (one + 2 * two)
    raw = (1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three)
    return [0, *(min(max(d, 0.1), k - 0.1) for k, d in enumerate(raw, 1))]


class PlainModel:
    def __init__(self, texts):
        self.words, self.pairs = Counter(), Counter()
        for text in texts:
            row = tokens(text)
            self.words.update(row)
            self.pairs.update(zip([END, *row[:-1]], row))
        self.follows = Counter(w for _, w in self.pairs)
        self.after = defaultdict(dict)
        for (v, w), n in self.pairs.items():
            self.after[v][w] = n
        self.high, self.low = discounts(self.pairs.values()), discounts(self.follows.values())

    def lower(self, word):
        n = self.follows[word]
        left = sum(self.low[min(m, 3)] for m in self.follows.values())
        return (n - self.low[min(n, 3)] + left / (len(self.words) + 1)) / len(self.pairs)

    def chance(self, before, word):
        row = self.after.get(before)
        if not row:
            return self.lower(word)
        n = row.get(word, 0)
        left = sum(self.high[min(m, 3)] for m in row.values())
        return (n - self.high[min(n, 3)] + left * self.lower(word)) / sum(row.values())


def test_scores_equal_plain_formulas(documents):
    pick = random.Random(5)
    vocabulary = [*"abcdefghij", "É", "The", "漢字"]
    texts = [" ".join(pick.choices(vocabulary, range(13, 0, -1), k=pick.randrange(30))) for _ in range(80)]
    texts += [None, "", "  a\tB \n", texts[0]]
    plain = PlainModel(texts)
    for before in [*plain.words, "unseen"]:
        assert sum(plain.chance(before, w) for w in [*plain.words, "other"]) == pytest.approx(1)
    model = train(documents(list(enumerate(texts))))
    unseen = [*texts, "a new word", "new new a b"]
    total, different = sum(plain.words.values()), len(plain.words)
    rows = {r.doc_id: r for r in score(documents(list(enumerate(unseen))), model).collect()}
    for i, text in enumerate(unseen):
        row = tokens(text)
        assert rows[i].n_tokens == len(row) and rows[i].train_tokens == total
        assert rows[i].n_known == sum(w in plain.words for w in row)
        assert rows[i].base_score == pytest.approx(sum(math.log10((plain.words[w] + 1) / (total + different + 1)) for w in row))
        assert rows[i].score == pytest.approx(sum(math.log10(plain.chance(v, w)) for v, w in zip([END, *row[:-1]], row)))


def test_empty_tables(documents):
    model = train(documents([]))
    row = score(documents([(1, "a b"), (None, None)]), model).orderBy("doc_id").collect()
    assert [r.n_tokens for r in row] == [1, 3] and all(r.n_known == 0 and r.score == 0 for r in row)
    assert score(documents([]), model).count() == 0


def test_counts_beyond_32_bits(tmp_path):
    keys, small, large = np.array([-5, 2, 9]), np.array([1, 2**32 - 1, 7]), np.array([1, 2**32 + 3, 2**40])
    for counts, bits in ((small, 32), (large, 64)):
        stored = write_counts(str(tmp_path), counts)
        assert read_counts(stored, 3).tolist() == counts.tolist() and read_counts(stored, 3).itemsize * 8 == bits
        shards = Shards(0, [write_array(str(tmp_path), keys)], [stored], np.array([3]), int(counts.sum()), np.zeros(4))
        ranks, found = shards.find(np.array([-5, 0, 2, 9]), np.zeros(4, dtype=np.int64))
        assert ranks.tolist() == [0, -1, 1, 2] and found.tolist() == [counts[0], 0, counts[1], counts[2]]

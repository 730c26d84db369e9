"""Classes of texts with known copies, and alignment against plain edit distance."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tallyframe.llm import near_copies
from tallyframe.llm.alignment import similar
from tallyframe.llm.components import components
from tallyframe.llm.near_copies import SPARE, classes, links_between, rarest, without_near_copies


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def edited(words, changes, pick):
    words = list(words)
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
    return words


def test_alignment_equals_edit_distance():
    pick = random.Random(2)
    left, right = [], []
    for _ in range(600):
        a = [pick.randrange(20) for _ in range(pick.randrange(50))]
        b = [x for x in a if pick.random() > 0.08] + [pick.randrange(20) for _ in range(pick.randrange(4))]
        left.append(np.array(a, dtype=np.uint32))
        right.append(np.array(b, dtype=np.uint32))
    want = [1 - distance(a, b) / max(len(a), len(b), 1) >= 0.8 for a, b in zip(left, right)]
    assert similar(left, right, 0.8).tolist() == want


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 50), (50, 70), (7, 7)]
    found = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 50 for i in (50, 70, 100)}}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_planted_copies(documents):
    pick = random.Random(4)
    base = [[f"w{pick.randrange(5000)}" for _ in range(pick.randrange(60, 200))] for _ in range(40)]
    rows, group, i = [], {}, 0
    for k, words in enumerate(base):
        for copy in range(1 + k % 4 + 60 * (k == 7)):
            rows.append((i, " ".join(words if copy == 1 else edited(words, 3 * (copy > 0), pick))))
            group[i] = k
            i += 1
    rows += [(1000, None), (1001, ""), (1002, "a b"), (1003, "a b"), (1004, "a c"), (1005, " ".join(f"x{j}" for j in range(9000)))]
    group |= {1000: "empty", 1001: "empty", 1002: "ab", 1003: "ab", 1004: "ac", 1005: "long"}
    first = {g: min(d for d in group if group[d] == g) for g in group.values()}
    docs = documents(rows + rows[:3])
    found = classes(docs).collect()
    assert len(found) == len(rows) + 3 and all(r.class_id == first[group[r.doc_id]] for r in found)
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(first.values())


@pytest.mark.parametrize("seed", [6, 7, 8])
def test_copies_among_thousands_with_the_same_passage(documents, seed):
    pick = random.Random(seed)
    some = lambda n: [f"w{pick.randrange(10**6)}" for _ in range(n)]
    shared = some(100)
    # every run of the first two copies also occurs in many longer texts, with smaller and with larger ids
    rows = [(i, " ".join(shared + some(30 + 40 * (i % 5)))) for i in range(3000) if i not in (1000, 1001, 2001)]
    rows += [(1000, " ".join(shared)), (1001, " ".join(shared[:-1] + ["other"]))]
    words = rows[2000][1].split()
    rows += [(2001, " ".join(edited(words[:100], 5, pick) + edited(words[100:], len(words) // 10, pick)))]
    found = {r.doc_id: r.class_id for r in classes(documents(rows)).collect()}
    assert found == {i: i for i in range(3000)} | {1001: 1000, rows[2000][0]: 2001}


def test_many_pairs_of_copies_that_share_a_passage_with_all(documents):
    pick = random.Random(11)
    some = lambda n: [f"w{pick.randrange(10**6)}" for _ in range(n)]
    shared, rows = some(150), []
    # two texts of a pair have little but the passage in common with the other pairs, and no run of words of their own
    for k in range(300):
        own = some(50)
        rows += [(2 * k, " ".join(shared + own)), (2 * k + 1, " ".join(shared + [w if i % 3 else f"new{k}-{i}" for i, w in enumerate(own)]))]
    found = {r.doc_id: r.class_id for r in classes(documents(rows)).collect()}
    assert found == {i: i - i % 2 for i in range(600)}


def test_similar_texts_share_rare_words():
    pick = random.Random(12)
    common = np.sort(np.array([pick.randrange(60) << 32 for _ in range(20)], dtype=np.int64))
    for _ in range(500):
        a = [pick.randrange(60) for _ in range(pick.randrange(5, 90))]
        b = [pick.randrange(60) if pick.random() < 0.15 else w for w in a]
        if similar([np.array(a, np.uint32)], [np.array(b, np.uint32)], 0.8)[0]:
            left, right = (rarest(np.array(t, np.uint32), common, np.arange(20) % 7, 0.8) for t in (a, b))
            assert len(np.intersect1d(left, right)) >= min(SPARE + 1, 0.8 * max(len(a), len(b)))


def test_classes_equal_those_of_comparing_all_pairs(documents):
    pick = random.Random(9)
    base = [[f"w{pick.randrange(400)}" for _ in range(pick.randrange(40, 120))] for _ in range(30)]
    texts = [edited(pick.choice(base), pick.randrange(12), pick) for _ in range(300)]
    pairs = [(i, j) for i in range(300) for j in range(i)]
    arrays = [np.array([hash(w) & 0xFFFFFFFF for w in t], dtype=np.uint32) for t in texts]
    want = list(range(300))
    for (i, j), same in zip(pairs, similar([arrays[i] for i, _ in pairs], [arrays[j] for _, j in pairs], 0.8)):
        if same:
            want = [min(want[i], want[j]) if c in (want[i], want[j]) else c for c in want]
    found = {r.doc_id: r.class_id for r in classes(documents([(i, " ".join(t)) for i, t in enumerate(texts)])).collect()}
    assert found == dict(enumerate(want))


def test_links_of_many_copies_are_as_few_as_the_copies():
    pick = np.random.default_rng(3)
    base = pick.integers(0, 10**6, (3, 100)).astype(np.uint32)
    words = [np.where(pick.random(100) < 0.03, 7, base[k % 3]).astype(np.uint32) for k in range(300)]
    links = links_between(words, np.arange(300), lambda k, others: np.ones(len(others), dtype=bool), 0.8)
    assert len(links) == 297 and all(i % 3 == j % 3 for i, j in links)


def test_texts_in_several_blocks_meet(documents, monkeypatch):
    monkeypatch.setattr(near_copies, "TOGETHER", 5000)
    pick = random.Random(13)
    some = lambda n: [f"w{pick.randrange(10**6)}" for _ in range(n)]
    shared, rows = some(150), []
    for k in range(60):
        own = some(50)
        rows += [(2 * k, " ".join(shared + own)), (2 * k + 1, " ".join(shared + [w if i % 3 else f"new{k}-{i}" for i, w in enumerate(own)]))]
    found = {r.doc_id: r.class_id for r in classes(documents(rows)).collect()}
    assert found == {i: i - i % 2 for i in range(120)}


def test_clashing_columns_stay(documents):
    rows = documents([(1, "a b c d"), (2, "a b c d")]).selectExpr("*", "doc_id as key", "text as `row`", "1 as _key")
    kept = without_near_copies(rows)
    assert kept.columns == rows.columns and [tuple(r)[5:] for r in kept.collect()] == [(1, "a b c d", 1)]


def test_scattered_changes(documents):
    pick, rows = random.Random(8), []
    for k in range(400):
        words = [f"w{pick.randrange(10**6)}" for _ in range(pick.randrange(100, 300))]
        changed = set(pick.sample(range(len(words)), int(len(words) * pick.uniform(0.15, 0.2))))
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join("new" + w if i in changed else w for i, w in enumerate(words)))]
    found = {r.doc_id: r.class_id for r in classes(documents(rows)).collect()}
    assert sum(found[2 * k + 1] == 2 * k for k in range(400)) >= 396


def test_no_ids_and_no_rows(documents):
    lone = documents([(None, "some words without an id at all"), (None, "some words without an id at all"), (5, "other")])
    assert len({r.class_id for r in classes(lone).collect()}) == 2 and without_near_copies(lone).count() == 2
    assert classes(documents([])).count() == 0

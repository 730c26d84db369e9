"""Targets against a plain water-filling loop, and what the documents then give."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tallyframe.llm.mixing import mix, mixed_documents


def filled(sizes, weights, total, limit):
    """Share out by weight, clamp what is over its limit, repeat with the rest."""
    targets, free, left = {}, dict(zip(sizes, weights)), total
    while free:
        level = left / sum(free.values())
        over = [s for s in free if level * free[s] >= limit * sizes[s]]
        if not over:
            return targets | {s: level * w for s, w in free.items()}
        for s in over:
            targets[s] = limit * sizes[s]
            left -= targets[s]
            del free[s]
    return targets


def test_targets_and_taken_words(documents):
    rows = [(i, "w " * (i % 37), f"s{i % 7}" if i % 7 else None) for i in range(3000)]
    got = mix(documents(rows)).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size and r.size == r.doc_id % 37
    order = sorted(sizes, key=lambda s: (s is None, s))
    want = filled({s: sizes[s] for s in order}, [(5, 2, 1)[i % 3] for i in range(len(order))],
                  1.5 * sum(sizes.values()), 2)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    for s in order:
        assert taken[s] == pytest.approx(want[s], abs=10)
    again = mix(documents(rows[::-1])).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, got), key=str)


def test_one_source_and_empty_texts(documents):
    got = {r.doc_id: r for r in mix(documents([(1, "a b c d"), (2, None), (3, " "), (4, "e f")])).collect()}
    assert got[1].target == 9 and got[2].taken == got[3].taken == 0
    assert got[1].taken + got[4].taken == 9
    assert [r.taken for r in mix(documents([(1, None), (2, "")])).collect()] == [0, 0]
    assert mix(documents([])).count() == 0


def test_mixed_documents_are_whole(documents):
    rows = [(i, f"line {i}\n" + "w " * (20 + i % 37), f"s{i % 3}") for i in range(6000)]
    texts, sizes, given = {r[0]: r[1] for r in rows}, defaultdict(int), defaultdict(int)
    for r in mixed_documents(documents(rows)).collect():
        assert r.text == texts[r.doc_id] and r.n_chars == len(r.text)
        given[r.source] += len(r.text.split())
    for r in mix(documents(rows)).collect():
        sizes[r.source] = r.target
    assert all(given[s] == pytest.approx(sizes[s], rel=0.005) for s in sizes)

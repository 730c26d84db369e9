"""Banded alignment of many pairs of word sequences at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CELLS = 1 << 16      # of all bands that advance together
WORDS = 1 << 20      # of all sequences held side by side


def similar(left: list[np.ndarray], right: list[np.ndarray], threshold: float) -> np.ndarray:
    """Whether each pair's edit similarity reaches ``threshold``.

    The similarity is 1 less the share of the longer sequence that must be
    inserted, deleted or replaced. A narrow band around the diagonal settles
    most pairs: what it finds is never below the true distance. The others get
    a band twice as wide, until it covers every distance that would do. A pair
    with too few words in common is turned down without an alignment. Words
    that both begin or end with cost nothing, so they are left out.
    """
    size = np.array([max(len(a), len(b), 1) for a, b in zip(left, right)])
    allowed = np.floor(size * (1 - threshold) + 1e-9).astype(int)
    ends = [_without_same_ends(a, b) for a, b in zip(left, right)]
    left, right = [a for a, _ in ends], [b for _, b in ends]
    size = np.array([max(len(a), len(b), 1) for a, b in ends])
    gap = np.array([abs(len(a) - len(b)) for a, b in zip(left, right)], dtype=int)
    found = np.zeros(len(left), dtype=bool)
    open_pairs, band = np.flatnonzero(gap <= allowed), 8
    while len(open_pairs):
        fits = open_pairs[gap[open_pairs] <= band]
        if len(fits):
            order = fits[np.argsort(size[fits], kind="stable")]
            for part in _batches(order, size, CELLS // (2 * band + 1)):
                distance = _banded([left[i] for i in part], [right[i] for i in part], band)
                found[part] = distance <= allowed[part]
        open_pairs = open_pairs[~found[open_pairs] & ((allowed[open_pairs] > band) | (gap[open_pairs] > band))]
        if band == 8:
            open_pairs = np.array([i for i in open_pairs if size[i] - _shared(left[i], right[i]) <= allowed[i]], dtype=int)
        band *= 2
    return found


def _without_same_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two sequences without the words that both begin with, and then without those that both end with."""
    for _ in range(2):
        n = min(len(a), len(b))
        other = np.flatnonzero(a[:n] != b[:n])
        same = other[0] if len(other) else n
        a, b = a[same:][::-1], b[same:][::-1]
    return a, b


def _batches(order: np.ndarray, size: np.ndarray, most: int) -> Iterator[np.ndarray]:
    """Runs of pairs sorted by size, few enough of the long ones to bound the memory."""
    start = 0
    while start < len(order):
        end = start + 1
        while end < len(order) and end - start < most and (end - start + 1) * size[order[end]] <= WORDS:
            end += 1
        yield order[start:end]
        start = end


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """Words that two sequences have in common, repetitions counted."""
    keys, n = np.unique(a, return_counts=True)
    others, m = np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(keys, others, assume_unique=True, return_indices=True)
    return int(np.minimum(n[i], m[j]).sum())


def _banded(left: list[np.ndarray], right: list[np.ndarray], band: int) -> np.ndarray:
    """Edit distances when no step leaves the band; lengths must differ by at most ``band``."""
    n, m = (np.array([len(x) for x in side]) for side in (left, right))
    width, rows = 2 * band + 1, int(n.max())
    a = np.zeros((len(left), rows), dtype=np.int64)
    b = np.full((len(left), max(rows, int(m.max())) + width + band), -1, dtype=np.int64)
    for k, (x, y) in enumerate(zip(left, right)):
        a[k, :len(x)] = x
        b[k, band:band + len(y)] = y
    steps = np.arange(width, dtype=np.int32)
    far = np.int32(1 << 28)
    # column k of a row i stands for the first i words of one side and i + k - band of the other
    now = np.where(steps >= band, steps - band, far).astype(np.int32)[None, :].repeat(len(left), axis=0)
    result = np.where(n == 0, m, 0)
    active = np.arange(len(left))
    for i in range(1, rows + 1):
        if len(active) > 1 and n[active[0]] < i and (n[active] < i).mean() > 0.25:
            keep = n[active] >= i
            active, now, a, b = active[keep], now[keep], a[keep], b[keep]
        best = now + (a[:, i - 1:i] != b[:, i - 1:i - 1 + width])
        np.minimum(best[:, :-1], now[:, 1:] + 1, out=best[:, :-1])
        if i <= band:
            best[:, :band - i] = far
            best[:, band - i] = i
        now = (np.minimum.accumulate(best - steps, axis=1) + steps).astype(np.int32)
        done = np.flatnonzero(n[active] == i)
        if len(done):
            result[active[done]] = now[done, m[active[done]] - i + band]
    return result

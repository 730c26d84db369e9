"""Where a series of counts changes its level."""

from __future__ import annotations

import numpy as np


def level_starts(counts: np.ndarray, lengths: np.ndarray, cut_price: float) -> list[int]:
    """Places at which the periods of even level begin; the first is 0.

    ``counts`` are events in consecutive steps that are ``lengths`` long. The
    steps are cut so that the sum of ``x * log(x / d)`` over the periods, with
    ``x`` events in a length of ``d``, less ``cut_price`` for each cut is
    greatest: the likelihood of a Poisson process whose rate is constant in
    each period. Best cuts of the first steps are extended one step at a time,
    so no set of cuts is tried twice. Of equally good choices that with later
    or fewer cuts may be either.
    """
    events, length = (np.concatenate([[0.0], np.cumsum(v, dtype=float)]) for v in (counts, lengths))
    best, starts = np.zeros(len(counts) + 1), [0] * (len(counts) + 1)
    best[0] = cut_price      # the first period costs nothing
    for end in range(1, len(counts) + 1):
        x, d = events[end] - events[:end], length[end] - length[:end]
        gain = best[:end] - cut_price + np.where(x > 0, x * np.log(np.maximum(x, 1e-300) / d), 0.0)
        starts[end] = int(np.flatnonzero(gain >= gain.max() - 1e-9)[0])
        best[end] = gain[starts[end]]
    found, end = [], len(counts)
    while end > 0:
        found.append(starts[end])
        end = starts[end]
    return found[::-1]

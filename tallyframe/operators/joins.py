"""Join helpers: size-checked broadcasts, and lookups by keys that many rows share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a lookup may have and still be copied to every executor. A row of a
# lookup here is well under 200 bytes, so this bounds a broadcast near 200 MB.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, rows: int | None = None,
                       max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it is known to be small.

    ``rows`` is a proven upper bound on the rows of ``df`` (for instance the
    row count of the table it is one row per key of); without it ``df`` is
    counted, up to ``max_rows + 1`` rows. Beyond ``max_rows`` the join is told
    to shuffle, where adaptive execution splits skewed keys: left to itself,
    Spark goes by the size of packed files and may still have the driver
    collect and broadcast millions of rows.
    """
    n = rows if rows is not None else df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df.hint("merge")


def join_uneven(df: DataFrame, lookup: DataFrame, keys: Sequence[str], key_rows: str, rows: int) -> DataFrame:
    """Left join to a lookup of any size when a single key may hold a large part of the rows.

    ``lookup`` has one row per key, and in ``key_rows`` how many rows of ``df``
    have that key; ``rows`` is the number of all. Keys of more than a
    thousandth of the rows are fewer than a thousand and are broadcast. The
    others join by a shuffle in which no key weighs much. Both sides are read
    twice: materialise them first. A NULL key matches nothing.
    """
    common = F.col(key_rows) * 1000 > rows
    often, seldom = F.broadcast(lookup.where(common)), lookup.where(~common).hint("merge")
    return df.join(often, list(keys)).unionByName(
        df.join(often, list(keys), "left_anti").join(seldom, list(keys), "left"))

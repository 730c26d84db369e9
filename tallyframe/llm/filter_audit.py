"""How the filters of a cleaning chain act on each other, for every order of them.

What a filter removes depends on the filters before it. Rows are counted once
by the set of filters that they fail. From these few counts, what is left after
any set of filters follows without reading the rows again: the sets are walked
so that each differs from the one before by a single filter. Every step of
every order is then the difference of two such states.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\u000b\f\r"


def survivors(failures: np.ndarray, amounts: np.ndarray, filters: int) -> np.ndarray:
    """Amounts left after every set of filters, a row for each set.

    A cell is a set of failed filters (``failures``, as bits) with its
    ``amounts``. The walk switches one filter on or off at a time. Each cell
    counts which of its failures are switched on; what is left changes only by
    cells whose count leaves or reaches zero.
    """
    states = np.zeros((1 << filters, amounts.shape[1]), dtype=np.int64)
    active, left, chosen = np.zeros(len(failures), dtype=np.int64), amounts.sum(axis=0), 0
    states[0] = left
    for turn in range(1, 1 << filters):
        switched = turn & -turn
        on = not chosen & switched
        chosen ^= switched
        touched = (failures & switched) != 0
        if on:
            left = left - amounts[touched & (active == 0)].sum(axis=0)
            active[touched] += 1
        else:
            active[touched] -= 1
            left = left + amounts[touched & (active == 0)].sum(axis=0)
        states[chosen] = left
    return states


def audit(rows: DataFrame, part: str, filters: Mapping[str, Column], losses: Mapping[str, Column] = {}) -> DataFrame:
    """For each part of the rows, every order of the filters and every step: what the step does.

    ``filters`` names the conditions under which a row fails; names are single
    characters. A null condition is not a failure. ``losses`` names conditions whose rows are counted
    when a step removes them. Returns ``part`` (null as an empty string),
    ``filter_order``, ``step`` (from 1), and of the step's filter: ``kept``
    (rows left), ``removed``, ``redundant`` (rows that fail it but were gone
    already), ``unique_fails`` (rows that fail nothing else), the losses, and
    ``shapley`` (rows that it removes, summed over all orders). A table without
    rows has no parts.
    """
    names = list(filters)
    failed = sum((F.when(bad, F.lit(1 << i)).otherwise(0) for i, bad in enumerate(filters.values())), F.lit(0))
    counts = (rows.select(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), failed.alias("failed"),
                          *[F.coalesce(c, F.lit(False)).cast("long").alias(f"_{i}") for i, c in enumerate(losses.values())])
              .groupBy("part", "failed").agg(F.count("*").alias("rows"), *[F.sum(f"_{i}").alias(f"_{i}") for i in range(len(losses))]))
    cells = counts.groupBy("part").agg(F.collect_list(F.array("failed", "rows", *[f"_{i}" for i in range(len(losses))])).alias("cells"))
    columns = ["kept", "removed", "redundant", "unique_fails", *losses, "shapley"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                cells = np.array(found, dtype=np.int64)
                orders, steps, figures = _steps(cells[:, 0], cells[:, 1:], names)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(orders)), pa.array(orders), pa.array(steps, pa.int32()), *map(pa.array, figures.T)],
                    names=["part", "filter_order", "step", *columns])

    return cells.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"`{c}` long" for c in columns))


def _steps(failures: np.ndarray, amounts: np.ndarray, names: Sequence[str]) -> tuple[list[str], list[int], np.ndarray]:
    """Orders, steps and figures of one part."""
    left = survivors(failures, amounts, len(names))
    fails = np.array([amounts[failures & (1 << i) != 0, 0].sum() for i in range(len(names))])
    alone = np.array([amounts[failures == 1 << i, 0].sum() for i in range(len(names))])
    orders, steps, at, figures = [], [], [], []
    for order in permutations(range(len(names))):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            gone = left[before] - left[after]
            orders.append("".join(names[j] for j in order))
            steps.append(step)
            at.append(i)
            figures.append([left[after][0], gone[0], fails[i] - gone[0], alone[i], *gone[1:]])
            before = after
    figures, at = np.array(figures, dtype=np.int64), np.array(at)
    shared = np.array([figures[at == i, 1].sum() for i in range(len(names))])
    return orders, steps, np.column_stack([figures, shared[at]])


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails: few words, few different ones, many capitals, markup signs."""
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(F.length(trimmed) > 0, F.split(trimmed, f"[{SPACES}]+")).otherwise(F.array().cast("array<string>"))
    return {"A": F.size(words) < 50,
            "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
            "C": F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * 5,
            "D": text.rlike("[#$%&*|]")}


def with_failures(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and the failures A to E of every document, in slim rows.

    E: the text is also that of a document with a smaller ``doc_id``, wherever
    it is. A null text counts as empty; documents without ``doc_id`` come last.
    Rows that repeat a ``doc_id`` are no copies of each other. Only digests are
    sent between tasks, and no task gathers the copies of a text.
    """
    text = F.coalesce("text", F.lit(""))
    found = documents.select("doc_id", "source", F.sha2(text, 256).alias("digest"), F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("place"),
                             *[bad.alias(name) for name, bad in text_failures(text).items()]).checkpoint()
    first = found.groupBy("digest").agg(F.min("place").alias("place")).withColumn("first", F.lit(True))
    return found.join(first, ["digest", "place"], "left").select("doc_id", "source", *"ABCD", F.col("first").isNull().alias("E"))


def audit_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the five filters per source, with the good and the toxic documents that each removes.

    ``labels`` (``doc_id``, ``quality``, ``toxic``) may lack documents; if it
    names one twice, any label counts.
    """
    known = (labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id")
             .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    rows = with_failures(documents).join(known, "doc_id", "left")
    return audit(rows, "source", {name: F.col(name) for name in "ABCDE"}, {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})

"""Nearest vectors by balanced posting lists.

A bounded sample of the vectors is divided again and again into clusters of
like size; their centres head the posting lists. Every vector is listed under
its nearest centre and, near a boundary, under others that are almost as near.
A query visits the lists whose centre is within a ratio of the nearest one's
distance, up to a number of lists. Both follow from the table itself: the true
neighbours of some queries show how far the others must look. Centres are found
by walking a graph of neighbours that every task holds in memory.

The measure is the largest inner product. One more component makes all vectors
equally long, and then the largest product is also the shortest distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LIST_SIZE = 256             # vectors that a posting list should have, replicas not counted
MAX_CENTRES = 16_384        # beyond this many lists the lists grow instead, and are split into blocks
BLOCK_ROWS = 4096           # vectors of a list that stay together
CELLS = 64                  # groups of blocks that tasks compare, at least
CELL_ROWS = 65_536          # vectors that a cell should have at most
TRIALS = 256                # queries whose true neighbours tell how many lists to visit
SAMPLE_BYTES = 32 << 20     # of the sample that the centres are found on
NEIGHBOURS = 24             # links of each centre in the graph
STEPS = 8                   # centres that a walk visits at once
ENTRIES = 16                # centres where every walk through the graph begins


@dataclass
class Centres:
    """Centres of the posting lists and the graph over them."""

    points: np.ndarray
    links: np.ndarray
    longest: float            # length that the extra component brings every vector to

    def extended(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Vectors with the component that makes them equally long; queries are stretched instead."""
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        if query:
            return np.hstack([vectors * (self.longest / np.maximum(norms, 1e-300)), np.zeros_like(norms)])
        return np.hstack([vectors, np.sqrt(np.maximum(self.longest**2 - norms**2, 0))])

    def search(self, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Centres nearest to each point, nearest first, and their distances.

        All points walk the graph together: each follows the links of its best
        centres not yet visited, and keeps the ``beam`` nearest found, until
        these have all been visited. Where that would look at as many centres
        as there are, each point is compared with all of them instead.
        """
        n = len(self.points)
        beam = min(beam, n)
        if beam * self.links.shape[1] >= n:
            far = self.all_distances(points)
            ids = np.argpartition(far, beam - 1, axis=1)[:, :beam]
            ids = np.take_along_axis(ids, np.argsort(np.take_along_axis(far, ids, 1), axis=1, kind="stable"), 1)
            return ids, np.take_along_axis(far, ids, 1)
        start = np.linspace(0, n - 1, min(max(ENTRIES, beam), n)).astype(np.intp)
        ids = np.repeat(start[None, :], len(points), axis=0)
        far = self._distances(points, ids)
        visited = np.zeros(ids.shape, dtype=bool)
        ids, far, visited = _nearest(ids, far, visited, beam)
        while (open_rows := np.flatnonzero((~visited).any(axis=1))).size:
            best = np.argsort(np.where(visited[open_rows], np.inf, far[open_rows]), axis=1)[:, :STEPS]
            visited[open_rows[:, None], best] = True
            new = self.links[ids[open_rows[:, None], best]].reshape(len(open_rows), -1)
            merged = _nearest(np.hstack([ids[open_rows], new]),
                              np.hstack([far[open_rows], self._distances(points[open_rows], new)]),
                              np.hstack([visited[open_rows], np.zeros(new.shape, dtype=bool)]), beam)
            ids[open_rows], far[open_rows], visited[open_rows] = merged
        return ids, np.sqrt(np.maximum(far, 0))

    def all_distances(self, points: np.ndarray) -> np.ndarray:
        """Distance of each point from every centre."""
        far = (points**2).sum(axis=1)[:, None] - 2 * points @ self.points.T + (self.points**2).sum(axis=1)
        return np.sqrt(np.maximum(far, 0))

    def _distances(self, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
        near = self.points[ids]
        return ((near - points[:, None, :]) ** 2).sum(axis=2)


def _nearest(ids: np.ndarray, far: np.ndarray, visited: np.ndarray, beam: int) -> tuple[np.ndarray, ...]:
    """Each row's ``beam`` nearest different ids, a visited one before its unvisited double."""
    order = np.lexsort((~visited, ids), axis=1)
    ids, far, visited = (np.take_along_axis(x, order, 1) for x in (ids, far, visited))
    far[:, 1:][ids[:, 1:] == ids[:, :-1]] = np.inf
    order = np.argsort(far, axis=1, kind="stable")[:, :beam]
    ids, far, visited = (np.take_along_axis(x, order, 1) for x in (ids, far, visited))
    return ids, far, visited | np.isinf(far)


def _clusters(points: np.ndarray, size: int, pick: np.random.Generator) -> Iterator[np.ndarray]:
    """Centres of clusters of at most ``size`` points, by dividing again and again."""
    if len(points) <= size:
        yield points.mean(axis=0)
        return
    k = min(8, -(-len(points) // size))
    centres = points[pick.choice(len(points), k, replace=False)]
    for _ in range(12):
        near = ((points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1)).argmin(axis=1)
        centres = np.array([points[near == c].mean(axis=0) if (near == c).any() else centres[c] for c in range(k)])
    parts = [points[near == c] for c in range(k)]
    if max(map(len, parts)) == len(points):     # nothing to tell them apart by
        yield points.mean(axis=0)
        return
    for part in parts:
        if len(part):
            yield from _clusters(part, size, pick)


def find_centres(vectors: DataFrame, seed: int = 1) -> Centres | None:
    """Centres for a table of different vectors (``vector``), from a bounded sample of them."""
    row = vectors.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("dim"),
                      F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)).alias("longest")).first()
    if not row.n:
        return None
    limit = max(SAMPLE_BYTES // (8 * row.dim), 1000)
    sample = vectors.orderBy(F.xxhash64("vector", F.lit(seed))).limit(limit) if row.n > limit else vectors
    column = sample.select("vector").toArrow().column(0).combine_chunks()
    points = column.flatten().to_numpy().reshape(-1, row.dim)
    longest = float(np.sqrt(row.longest))
    lists = min(max(row.n // LIST_SIZE, 1), MAX_CENTRES)
    centres = Centres(points[:1], np.zeros((1, 1), np.intp), longest)
    points = centres.extended(points, query=False)
    centres.points = np.array(list(_clusters(points, -(-len(points) // lists), np.random.default_rng(seed))))
    centres.links = _graph(centres.points)
    return centres


def _graph(points: np.ndarray) -> np.ndarray:
    """Links from each point to its nearest ones, and back to it from some of these.

    Without the links back, a point that is nobody's near neighbour could not
    be reached. Free places repeat the point itself.
    """
    n = len(points)
    degree = min(NEIGHBOURS, n - 1)
    squares, near = (points**2).sum(axis=1), []
    for k in range(0, n, 1024):
        far = squares - 2 * points[k:k + 1024] @ points.T
        near.append(np.argsort(far, axis=1)[:, :degree + 1])
    near = np.vstack(near)
    back, used = np.repeat(np.arange(n)[:, None], NEIGHBOURS, axis=1), np.zeros(n, dtype=int)
    for one, row in enumerate(near):
        free = [other for other in row if other != one and used[other] < NEIGHBOURS][:4]
        for other in free:
            back[other, used[other]] = one
            used[other] += 1
    return np.hstack([near, back])


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _listed(vectors: DataFrame, centres: Centres, ratio: float, most: int) -> DataFrame:
    """A row for every list that a vector belongs in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, 512):
                batch = whole.slice(k, 512)
                ids, far = centres.search(centres.extended(_matrix(batch.column(1)), query=False), 32)
                row, place = np.nonzero((far <= far[:, :1] * ratio + 1e-12)[:, :most])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row, place].astype(np.int32)), batch.column(0).take(pa.array(row)),
                     batch.column(1).take(pa.array(row))], names=["list", "id", "vector"])

    return vectors.select("id", "vector").mapInArrow(run, "list int, id long, vector array<double>")


def _best(row: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best different ids of each row."""
    order = np.lexsort((ids, row))
    row, ids, scores = row[order], ids[order], scores[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (ids[1:] != ids[:-1])
    row, ids, scores = row[new], ids[new], scores[new]
    order = np.lexsort((ids, -scores, row))
    row, ids, scores = row[order], ids[order], scores[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], ids[first], scores[first]


def _top(points: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Places, ids and scores of the ``k`` vectors with the largest products for each point, ties to smaller ids.

    A product of matrices may give equal vectors slightly different scores, so
    all vectors about as good as the last are taken and scored by themselves.
    """
    scores, k = points @ vectors.T, min(k, len(ids))
    last = np.partition(scores, -k, axis=1)[:, -k][:, None]
    row, place = np.nonzero(scores >= last - 1e-9 * np.maximum(np.abs(last), 1e-30))
    return _best(row, ids[place], np.einsum("ij,ij->i", points[row], vectors[place]), k)


def _reach(vectors: DataFrame, listed: DataFrame, queries: DataFrame, centres: Centres, k: int,
           recall: float) -> tuple[int, float]:
    """How many lists, and up to which ratio of distances, queries must visit to find their neighbours.

    Some queries are compared with all vectors. Where their true neighbours
    are listed tells both bounds; each may lose half of what ``recall`` allows.
    """
    trial = queries.orderBy(F.xxhash64("id")).limit(TRIALS).select("id", "vector").toArrow()
    if not trial.num_rows:
        return 1, 1.0
    own, points = trial.column("id").to_numpy(), _matrix(trial.column("vector"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        for batch in batches:
            if batch.num_rows:
                new = _top(points, _matrix(batch.column(1)), batch.column(0).to_numpy(), k + 1)
                held = _best(*(np.concatenate(pair) for pair in zip(held, new)), k + 1)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], names=["trial", "id", "score"])

    place = F.row_number().over(Window.partitionBy("trial").orderBy(F.desc("score"), "id"))
    true = (vectors.select("id", "vector").mapInArrow(run, "trial long, id long, score double")
            .withColumn("_place", place).where(F.col("_place") <= k + 1).select("trial", "id"))
    where = listed.select("id", "list").join(F.broadcast(true), "id").select("trial", "id", "list").toArrow()
    row, ids, lists = (where.column(x).to_numpy() for x in ("trial", "id", "list"))
    row, ids, lists = (x[ids != own[row]] for x in (row, ids, lists))
    if not len(row):
        return 1, 1.0
    far = centres.all_distances(centres.extended(points, query=True))
    rank = np.argsort(np.argsort(far, axis=1), axis=1)[row, lists]
    ratio = (far / np.maximum(far.min(axis=1, keepdims=True), 1e-12))[row, lists]
    _, pair = np.unique(np.stack([row, ids]), axis=1, return_inverse=True)
    share, needed = 1 - (1 - recall) / 2, []
    for values in (rank + 1, ratio):
        least = np.full(pair.max() + 1, np.inf)     # a neighbour is found in the first of its lists
        np.minimum.at(least, pair.ravel(), values)
        needed.append(np.quantile(least, share, method="higher"))
    return int(needed[0]), float(needed[1])


def _visits(queries: DataFrame, centres: Centres, ratio: float, most: int, first: np.ndarray, blocks: np.ndarray,
            cells: int) -> DataFrame:
    """For every query and every cell that it visits, the lists to look at there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, 128):
                batch = whole.slice(k, 128)
                ids, far = centres.search(centres.extended(_matrix(batch.column(1)), query=True), most + 16)
                row, place = np.nonzero((far <= far[:, :1] * ratio + 1e-12)[:, :most])
                lists = ids[row, place]
                times = np.minimum(blocks[lists], cells)
                block = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                row, lists = np.repeat(row, times), np.repeat(lists, times)
                cell = (first[lists] + block) % cells
                order = np.lexsort((cell, row))
                row, cell, lists = row[order], cell[order], lists[order]
                starts = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (cell[1:] != cell[:-1])])[:len(row)])
                of = pa.array(row[starts])
                bounds = pa.array(np.append(starts, len(row)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell[starts].astype(np.int32)), batch.column(0).take(of), batch.column(1).take(of),
                     pa.ListArray.from_arrays(bounds, pa.array(lists.astype(np.int32)))],
                    names=["cell", "id", "vector", "lists"])

    return queries.select("id", "vector").mapInArrow(run, "cell int, id long, vector array<double>, lists array<int>")


def _compare(k: int):
    """Best ``k`` vectors of a cell for each query, from the lists that the query visits."""
    def run(key: tuple, listed: pa.Table, asking: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if listed.num_rows and asking.num_rows:
            listed = listed.sort_by("list")
            ids, vectors = listed.column("id").to_numpy(), _matrix(listed.column("vector"))
            heads, starts = np.unique(listed.column("list").to_numpy(), return_index=True)
            ends = np.append(starts[1:], len(ids))
            for start in range(0, asking.num_rows, 1024):
                part = asking.slice(start, 1024)
                points, lists = _matrix(part.column("vector")), part.column("lists").combine_chunks()
                row, visited = np.repeat(np.arange(len(points)), lists.value_lengths()), lists.flatten().to_numpy()
                hits = []
                for head, a, b in zip(heads, starts, ends):
                    rows = row[visited == head]
                    if len(rows):
                        place, near, score = _top(points[rows], vectors[a:b], ids[a:b], k)
                        hits.append((rows[place], near, score))
                if hits:
                    place, near, score = _best(*map(np.concatenate, zip(*hits)), k)
                    found.append((part.column("id").to_numpy()[place], near, score))
        return pa.table(dict(zip(("query", "id", "score"), map(np.concatenate, zip(*found)))))
    return run


def nearest(vectors: DataFrame, is_query: str, k: int = 20, list_ratio: float = 1.1, max_replicas: int = 4,
            query_ratio: float = 1.35, min_lists: int = 96, recall: float = 0.99) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition
    that chooses the queries. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, in double precision on the vectors as given; ties
    go to the smaller ``vec_id``, and a query never finds its own id. Vectors
    that are null, zero, or of another length than most, or that hold a null
    or non-finite number, take no part. A repeated row counts once.

    A query visits up to ``min_lists`` lists within ``query_ratio`` of the
    nearest one's distance, or as many more and as much farther as it takes to
    find the share ``recall`` of the true neighbours, measured on this table.

    Equal vectors are indexed and searched once and share the answer, so many
    copies of one vector make no long list.
    """
    usable = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
              .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
              .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
              .where(F.exists("vector", lambda x: x != 0)))
    length = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.where(F.size("vector") == (length.n if length else 0))
    # k + 1 ids of each different vector are all that any answer can hold
    first = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    different = (usable.withColumn("_rank", first).where(F.col("_rank") <= k + 1).groupBy("vector")
                 .agg(F.min("vec_id").alias("id"), F.sort_array(F.collect_set("vec_id")).alias("members")).checkpoint())
    asked = (usable.where(is_query).distinct().join(different.select("vector", "id"), "vector")
             .select(F.col("vec_id").alias("query_id"), F.col("id").alias("query")).checkpoint())
    centres = find_centres(different)
    if centres is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    listed = _listed(different, centres, list_ratio, max_replicas).checkpoint()
    queries = different.join(asked.select(F.col("query").alias("id")).distinct(), "id", "left_semi")
    lists, ratio = _reach(different, listed, queries, centres, k, recall)
    rows = np.zeros(len(centres.points), dtype=np.int64)
    for one in listed.groupBy("list").count().collect():
        rows[one["list"]] = one["count"]
    # long lists are divided into blocks, and the blocks dealt to the cells in turn
    blocks, cells = -(-rows // BLOCK_ROWS), max(CELLS, int(-(-rows.sum() // CELL_ROWS)))
    first = np.cumsum(blocks) - blocks
    visits = _visits(queries, centres, max(ratio * (1 + 1e-9), query_ratio), max(lists, min_lists), first, blocks, cells)
    places = vectors.sparkSession.createDataFrame(
        pa.table({"list": pa.array(np.arange(len(rows)), pa.int32()), "first": first, "blocks": blocks}))
    listed = (listed.join(F.broadcast(places), "list")
              .select(((F.col("first") + F.pmod(F.xxhash64("id"), F.col("blocks"))) % cells).cast("int").alias("cell"),
                      "list", "id", "vector"))
    scored = (listed.groupBy("cell").cogroup(visits.groupBy("cell"))
              .applyInArrow(_compare(k + 1), "query long, id long, score double")
              .groupBy("query", "id").agg(F.max("score").alias("score")))
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    answers = (scored.join(different.select("id", "members"), "id")
               .select("query", "score", F.explode("members").alias("vec_id"))
               .withColumn("_rank", best).where(F.col("_rank") <= k + 1)
               .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("_rank", "vec_id", "score"))).alias("found")))
    own = F.filter("found", lambda x: x["vec_id"] != F.col("query_id"))
    return (asked.join(answers, "query").select("query_id", F.posexplode(F.slice(own, 1, k)).alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score"))

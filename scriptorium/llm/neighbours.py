"""Approximate nearest neighbours by inner product.

Vectors are projected to a few dimensions with a Gaussian matrix, which is
2-stable: the squared distance of two projections is the squared distance of the
vectors times a chi-square variable.  A kd-tree over the projections deals the
vectors to cells, and each cell has a tree of its own.  Queries take leaves by
rising projected distance and verify their vectors, until a vector that far away in
the projection is, by that distribution, unlikely to beat the neighbours found (Sun
et al., 2014).  They begin in the cell where they lie.  What they find there lets
them pass over most of the others where vectors form groups.

One more coordinate gives all vectors the same length, so that the largest inner
product is the smallest distance.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

#: Dimensions of the projection, vectors in a cell, and vectors in a leaf.
DIMENSIONS, CELL, LEAF = 8, 20_000, 64
#: Vectors that the cells are laid out by; all vectors are then dealt to them.
SAMPLE = 50_000
#: Share of true neighbours that the stopping test is set to keep.
KEPT = 0.97
#: Queries sent to the cells at once, and queries close together that share their leaves.
QUERIES, TOGETHER = 20_000, 128


def chi_square_bound(share: float, freedom: int) -> float:
    """The value that a chi-square variable stays below with probability
    ``share``; ``freedom`` must be even."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 2
        tail = math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(freedom // 2))
        low, high = (x, high) if 1 - tail < share else (low, x)
    return high


def usable(vectors: DataFrame, id: str, vector: str) -> DataFrame:
    """``(id, v)`` of the vectors that can be compared: with an id, not null,
    not zero, and without null or non-finite components."""
    values = F.col(vector).cast("array<double>")
    bad = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col(id).isNotNull() & F.col(vector).isNotNull()).select(
        F.col(id).cast("bigint").alias("id"), values.alias("v"), bad.alias("bad")
    )
    return rows.where(~F.col("bad") & F.exists("v", lambda x: x != 0)).select("id", "v")


def _matrix(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _leaves(points: np.ndarray, size: int = LEAF) -> tuple[np.ndarray, np.ndarray]:
    """Order of the points by leaf of a kd-tree, and where leaves begin."""
    order, cuts, open_ = np.arange(len(points)), [0], [(0, len(points))]
    while open_:
        low, high = open_.pop()
        if high - low <= size:
            cuts.append(high)
            continue
        own = order[low:high]
        axis = np.argmax(np.ptp(points[own], axis=0))
        half = (high - low) // 2
        order[low:high] = own[np.argpartition(points[own, axis], half)]
        open_ += [(low + half, high), (low, low + half)]
    return order, np.array(sorted(cuts))


class Cells:
    """A kd-tree that halves the sampled points ``depth`` times."""

    def __init__(self, points: np.ndarray, depth: int):
        self.depth, self.axes, self.values = depth, np.zeros(1 << depth, np.int64), np.zeros(1 << depth)
        cell = np.zeros(len(points), np.int64)
        for level in range(depth):
            for k in range(1 << level):
                own = points[cell == k]
                if len(own):
                    node = (1 << level) + k
                    self.axes[node] = np.argmax(np.ptp(own, axis=0))
                    self.values[node] = np.median(own[:, self.axes[node]])
            cell = self.find(points, level + 1)

    def find(self, points: np.ndarray, depth: int | None = None) -> np.ndarray:
        cell = np.zeros(len(points), np.int64)
        for level in range(self.depth if depth is None else depth):
            node = (1 << level) + cell
            cell = 2 * cell + (points[np.arange(len(points)), self.axes[node]] > self.values[node])
        return cell


def projection(width: int, seed: int) -> np.ndarray:
    """The Gaussian matrix for vectors of ``width`` components and the added one."""
    return np.random.default_rng(seed).normal(size=(width + 1, DIMENSIONS))


def _project(vectors: np.ndarray, longest: float, seed: int) -> np.ndarray:
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    return np.column_stack([vectors, rest]) @ projection(vectors.shape[1], seed)


def build_index(vectors: DataFrame, seed: int = 0) -> tuple[DataFrame, Cells, float]:
    """The vectors of each cell with their kd-tree, the cells, and the largest
    length of a vector.  ``vectors`` are ``usable`` ones of one dimension."""
    square = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    size = vectors.agg(F.count(F.lit(1)).alias("n"), F.max(square).alias("square")).first()
    longest = math.sqrt(size.square or 0.0)

    def shaken(ids: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Points moved a very little by their ids, so that equal ones can be parted."""
        return points + ((ids * 0x5851F42D4C957F2D >> 33) & 0xFFFFF)[:, None] * (longest * 1e-14)

    depth = max(0, math.ceil(math.log2(size.n / CELL))) if size.n else 0
    sample = vectors.where(F.rand(seed) < SAMPLE / size.n).toArrow() if depth else None
    points = shaken(sample["id"].to_numpy(), _project(_matrix(sample["v"]), longest, seed)) if depth else np.zeros((0, DIMENSIONS))
    cells = Cells(points, depth)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = shaken(batch.column("id").to_numpy(), _project(_matrix(batch.column("v")), longest, seed))
                yield pa.record_batch([pa.array(cells.find(own)), *batch.columns], ["cell", "id", "v"])

    def build(rows: pa.Table) -> pa.Table:
        ids, own = rows["id"].to_numpy(), _matrix(rows["v"])
        points = _project(own, longest, seed)
        order, cuts = _leaves(points)
        arrays = {"ids": ids[order], "vectors": own[order], "cuts": cuts,
                  "low": np.minimum.reduceat(points[order], cuts[:-1]), "high": np.maximum.reduceat(points[order], cuts[:-1])}
        return pa.table([rows["cell"][:1], *(pa.array([a.tobytes()], pa.binary()) for a in arrays.values())], ["cell", *arrays])

    dealt = vectors.mapInArrow(deal, "cell bigint, id bigint, v array<double>")
    fields = "cell bigint, ids binary, vectors binary, cuts binary, low binary, high binary"
    return materialize(dealt.groupBy("cell").applyInArrow(build, fields)), cells, longest


def _best(query: np.ndarray, order: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Rows sorted by query and then by ``order``, and the place of each in its query."""
    rows = np.lexsort([*reversed(order), query])
    own = query[rows]
    return rows, np.arange(len(own)) - np.searchsorted(own, own)


def _verify(names: np.ndarray, wanted: np.ndarray, gaps: np.ndarray, reach: np.ndarray, ids: np.ndarray,
            vectors: np.ndarray, cuts: np.ndarray, k: int, stop_at) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, row and score of the ``k`` nearest vectors found for queries that lie
    close together.  ``gaps`` are the squared projected distances of leaves from
    queries, and ``reach`` the scores that vectors must have at least."""
    order = np.argsort(gaps.min(axis=0), kind="stable")
    ahead = np.minimum.accumulate(gaps[:, order[::-1]], axis=1)[:, ::-1]  # nearest leaf not yet taken
    slack = 1e-9 * np.linalg.norm(wanted, axis=1) * max(np.sqrt((vectors**2).sum(axis=1).max()), 1e-300)
    query, rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    reach, at, step = reach.copy(), 0, 4
    while at < len(order):
        open_ = np.flatnonzero(ahead[:, at] < stop_at(reach))
        if not len(open_):
            break
        own = np.concatenate([np.arange(cuts[x], cuts[x + 1]) for x in order[at : at + step]])
        found = wanted[open_] @ vectors[own].T
        good = (found >= (reach - slack)[open_, None]) & (ids[own] != names[open_, None])
        a, b = np.nonzero(good)
        query, rows, scores = (np.concatenate(x) for x in ((query, open_[a]), (rows, own[b]), (scores, found[a, b])))
        place, rank = _best(query, [-scores])
        last = place[rank == k - 1]
        reach[query[last]] = np.maximum(reach[query[last]], scores[last])
        keep = scores >= (reach - slack)[query]
        query, rows, scores = query[keep], rows[keep], scores[keep]
        at, step = at + step, step * 2
    scores = np.concatenate([np.zeros(0), *((vectors[rows[x : x + 65536]] * wanted[query[x : x + 65536]]).sum(axis=1)
                                            for x in range(0, len(rows), 65536))])
    place, rank = _best(query, [-scores, ids[rows]])
    top = place[rank < k]
    return query[top], rows[top], scores[top]


def nearest(vectors: DataFrame, queries: DataFrame, k: int, id: str = "vec_id", vector: str = "embedding",
            seed: int = 0, kept: float = KEPT) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``, the exact inner product.

    Ties go to the smaller id.  A query never finds rows with its own id.
    Vectors and queries that are null, zero, or hold null or non-finite
    components take no part, nor do rows without an id.  All vectors must have
    the same number of components.
    """
    spark = vectors.sparkSession
    index, cells, longest = build_index(usable(vectors, id, vector), seed)
    asked = materialize(usable(queries, id, vector).dropDuplicates(["id"]))
    bound = chi_square_bound(kept, DIMENSIONS)
    passes = max(1, -(-asked.count() // QUERIES))

    def search(shared, at_home: bool):
        """Searches each cell for the queries that lie in it, or for the others."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, wanted, reach = shared.value
            length = np.linalg.norm(wanted, axis=1)
            # at full length, like all vectors with their added coordinate
            aims = _project(wanted / length[:, None] * longest, longest, seed)
            home = cells.find(aims)
            for batch in batches:
                for row in batch.to_pylist():
                    ids, cuts = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["cuts"], np.int64)
                    own = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
                    low, high = (np.frombuffer(row[x]).reshape(-1, DIMENSIONS) for x in ("low", "high"))
                    here = np.flatnonzero((home == row["cell"]) == at_home)
                    if not len(here):
                        continue
                    order, groups = _leaves(aims[here], TOGETHER)
                    for a, b in zip(groups[:-1], groups[1:], strict=True):
                        q = here[order[a:b]]
                        aim = aims[q, None]
                        gaps = (np.maximum(np.maximum(low - aim, aim - high), 0) ** 2).sum(axis=2)
                        # a vector with the inner product s lies at this squared distance
                        # (a little more, for copies of the query elsewhere)
                        far = lambda s, q=q: bound * np.maximum((2 + 1e-9) * longest**2 - 2 * s / length[q] * longest, 0)
                        query, rows, scores = _verify(names[q], wanted[q], gaps, reach[q], ids, own, cuts, k, far)
                        columns = [names[q][query], ids[rows], scores]
                        yield pa.record_batch([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

        return index.mapInArrow(run, "query_id bigint, vec_id bigint, score double")

    found = []
    for part in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == part).toArrow()
        if not len(rows):
            continue
        names, wanted = rows["id"].to_numpy(), _matrix(rows["v"])
        reach = np.full(len(names), -np.inf)
        first = materialize(search(spark.sparkContext.broadcast((names, wanted, reach)), True))
        found.append(first)
        if cells.depth:
            full = first.groupBy("query_id").agg(F.min("score").alias("least"), F.count(F.lit(1)).alias("n"))
            full = full.where(F.col("n") == k).toArrow()
            order = np.argsort(names)
            reach[order[np.searchsorted(names, full["query_id"].to_numpy(), sorter=order)]] = full["least"].to_numpy()
            found.append(search(spark.sparkContext.broadcast((names, wanted, reach)), False))
    if not found:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )

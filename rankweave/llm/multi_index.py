"""Approximate nearest neighbours by inner product over an inverted multi-index."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rankweave.llm.common import materialise, table

#: Vectors that the codebooks are fitted on, at most: those with the smallest hash of their id.
SAMPLE_ROWS = 20_000
#: Rows of one first-half cell that a task holds, and queries that it compares them with.
PART_ROWS, SLICE_QUERIES = 20_000, 50_000


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vec`` of the rows that can be searched.

    Leaves out null ids, vectors that are null, zero, or hold a null or non-finite
    component, and vectors whose length is not the most frequent one.
    """
    vec = F.col("embedding").cast("array<double>")
    finite = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), vec.alias("vec")).where(F.col("vec_id").isNotNull() & finite & F.exists(vec, lambda x: x != 0))
    usual = rows.groupBy(F.size("vec").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vec") == (usual["n"] if usual else 0))


def _codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Centroids of ``points`` by Lloyd's algorithm, started from distinct points."""
    points = np.unique(points, axis=0)
    centres = points[np.random.default_rng(7).permutation(len(points))[:size]]
    for _ in range(rounds):
        own = _nearest(points, centres)
        counts = np.bincount(own, minlength=len(centres))
        sums = np.stack([np.bincount(own, c, len(centres)) for c in points.T], axis=1)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The index of each point's nearest centroid."""
    return (points @ centres.T * -2 + (centres**2).sum(axis=1)).argmin(axis=1)


def _visit(first: np.ndarray, second: np.ndarray, rows: np.ndarray, enough: int) -> dict[int, list[int]]:
    """Cells in falling order of summed inner products, until they hold ``enough`` rows.

    ``first`` and ``second`` are a query's inner products with the centroids of each
    half, ``rows`` the number of rows per cell. Returns the second-half centroids to
    visit under each first-half one. The heap holds the frontier of the two sorted lists.
    """
    a, b = (-first).argsort(kind="stable"), (-second).argsort(kind="stable")
    x, y, held = (-first[a]).tolist(), (-second[b]).tolist(), rows[np.ix_(a, b)].tolist()
    heap, found = [(x[0] + y[0], 0, 0)], 0
    cells: dict[int, list[int]] = {}
    while heap and found < enough:
        _, i, j = heapq.heappop(heap)
        if held[i][j]:
            found += held[i][j]
            cells.setdefault(int(a[i]), []).append(int(b[j]))
        if j == 0 and i + 1 < len(x):
            heapq.heappush(heap, (x[i + 1] + y[0], i + 1, 0))
        if j + 1 < len(y):
            heapq.heappush(heap, (x[i] + y[j + 1], i, j + 1))
    return cells


def _best(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows for each query among the cells that it visits.

    Copies of one vector are compared once; of each, the k + 1 smallest ids can matter.
    """
    out: list[np.ndarray] = [np.zeros((0, 2), np.int64)]
    scores: list[np.ndarray] = [np.zeros(0)]
    if queries.num_rows and rows.num_rows:
        ids, order = rows["vec_id"].to_numpy(), np.argsort(rows["vec_id"].to_numpy(), kind="stable")
        vectors, second = _matrix(rows["vec"])[order] + 0.0, rows["second"].to_numpy()[order]
        ids = ids[order]
        _, one, own = np.unique(vectors.view(f"V{vectors.shape[1] * 8}").ravel(), return_index=True, return_inverse=True)
        by_copy = np.argsort(own, kind="stable")
        sizes = np.bincount(own)
        starts, sizes = sizes.cumsum() - sizes, np.minimum(sizes, k + 1)
        vectors, second = vectors[one], second[one]
        asked, all_queries = queries["query_id"].to_numpy(), _matrix(queries["vec"])
        cells = queries["seconds"].to_pylist()
        for at in range(0, len(asked), 256):
            q = all_queries[at : at + 256]
            open_cells = np.zeros((len(q), int(second.max()) + 1), bool)
            for i, own_cells in enumerate(cells[at : at + 256]):
                open_cells[i, [c for c in own_cells if c < open_cells.shape[1]]] = True
            near = np.where(open_cells[:, second], q @ vectors.T, -np.inf)
            least = np.partition(near, -(k + 1), axis=1)[:, -(k + 1)] if near.shape[1] > k + 1 else np.full(len(q), -np.inf)
            slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(least), least, 0)))
            i, j = np.nonzero((near >= (least - slack)[:, None]) & np.isfinite(near))
            # A product of matrices may round copies apart; this sum treats every row alike.
            exact = (q[i] * vectors[j]).sum(axis=1)
            copies = sizes[j]
            i, exact, begin = np.repeat(i, copies), np.repeat(exact, copies), np.repeat(starts[j], copies)
            step = np.arange(len(i)) - np.repeat(copies.cumsum() - copies, copies)
            vec = ids[by_copy[begin + step]]
            other = vec != asked[at + i]
            i, exact, vec = i[other], exact[other], vec[other]
            order = np.lexsort((vec, -exact, i))
            i, exact, vec = i[order], exact[order], vec[order]
            counts = np.bincount(i, minlength=len(q))
            top = np.arange(len(i)) - (counts.cumsum() - counts)[i] < k
            out.append(np.stack([asked[at + i[top]], vec[top]], axis=1))
            scores.append(exact[top])
    pairs = np.concatenate(out)
    return pa.table([pairs[:, 0], pairs[:, 1], np.concatenate(scores)], names=["query_id", "vec_id", "score"])


def nearest_by_inner_product(vectors: DataFrame, every: int = 20, k: int = 20, codes: int = 128, share: float = 0.45) -> DataFrame:
    """The ``k`` nearest other vectors of each row whose vec_id is divisible by ``every``.

    Takes ``vec_id`` and ``embedding``. Each half of the vectors is quantised with its own
    codebook of ``codes`` centroids; a query visits pairs of centroids from the most
    promising on, until they hold the ``share`` of all rows, and is compared exactly with
    the rows there. Returns ``query_id, rank, vec_id, score``, nearest first, ties to the
    smaller vec_id.

    The default share finds nine in ten of the true neighbours even among vectors that
    point in all directions alike, the worst case for an index; vectors with clusters
    need a small part of it.

    Rows that :func:`usable_vectors` leaves out are neither searched nor found. Copies of
    one vector are rows of their own; an empty table gives an empty result.
    """
    rows = usable_vectors(vectors)
    total = rows.count()
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vec").toArrow()
    points = _matrix(sample["vec"]) if total else np.zeros((1, 2))
    half = (points.shape[1] + 1) // 2
    books = _codebook(points[:, :half], codes), _codebook(points[:, half:], codes)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column(1))
                cells = [pa.array(_nearest(h, b).astype(np.int32)) for h, b in zip((x[:, :half], x[:, half:]), books)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *cells], names=["vec_id", "vec", "first", "second"])

    index = materialise(rows.mapInArrow(assign, "vec_id long, vec array<double>, first int, second int"), "multi-index")
    filled = np.zeros((len(books[0]), len(books[1])), np.int64)
    for r in index.groupBy("first", "second").count().collect():  # one row per cell
        filled[r["first"], r["second"]] = r["count"]
    parts = np.maximum(1, -(-filled.sum(axis=1) // PART_ROWS))
    enough = max(math.ceil(share * total), k + 1)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, x in enumerate(_matrix(batch.column(1)) if len(batch) else ()):
                for cell, seconds in _visit(books[0] @ x[:half], books[1] @ x[half:], filled, enough).items():
                    found += [(row, cell, part, seconds) for part in range(parts[cell])]
            if found:
                row, cell, part, seconds = zip(*found)
                own = batch.take(pa.array(row))
                columns = [*own.columns, pa.array(cell, pa.int32()), pa.array(part, pa.int32()), pa.array(seconds, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, names=["query_id", "vec", "first", "part", "seconds"])

    asked = index.where(F.col("vec_id") % every == 0)
    slices = max(1, math.ceil(total / every / SLICE_QUERIES))
    queries = asked.select("vec_id", "vec").mapInArrow(probe, "query_id long, vec array<double>, first int, part int, seconds array<int>")
    queries = queries.withColumn("slice", F.pmod(F.xxhash64("query_id"), F.lit(slices)).cast("int"))
    part = F.pmod(F.xxhash64("vec_id"), F.element_at(F.array(*(F.lit(int(p)) for p in parts)), F.col("first") + 1)).cast("int")
    dealt = index.withColumns({"part": part, "slice": F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))})
    keys = ("first", "part", "slice")
    best = queries.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInArrow(lambda q, r: _best(q, r, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth of the ``embeddings``."""
    return nearest_by_inner_product(table(spark, tables_dir, "embeddings"))

"""Approximate nearest neighbours by largest inner product, along shifted Hilbert curves.

Each curve orders all vectors by a Hilbert key of four random projections, shifted differently for
each curve.  A curve is cut into cells of neighbouring keys.  A query is compared with its own cell
and the cells next to it on every curve; the best of all curves are merged and ranked exactly.

The share of the vectors that a query meets is fixed, not their number: near vectors of many
dimensions are spread thinly over any curve, and narrower windows would lose them as data grows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BITS = 12
PROJECTIONS = 4


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on a Hilbert curve of each row of integer coordinates below 2 ** bits."""
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for axis in x:
            high = (axis & bit) != 0
            swap = np.where(high, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(high, below, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] & (1 << level)) != 0, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(turn)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | ((axis >> level) & 1)
    return key


@dataclass
class Curves:
    """Projections, their ranks in a sample, shifts and cell edges of each curve."""

    longest: float
    axes: np.ndarray
    ranks: np.ndarray
    shifts: np.ndarray
    edges: list[np.ndarray]

    def keys(self, vectors: np.ndarray, curve: int, as_query: bool) -> np.ndarray:
        length = np.linalg.norm(vectors, axis=1)
        # One more coordinate puts all vectors on a sphere, where the nearest has the largest product.
        more = np.sqrt(np.maximum(self.longest**2 - length**2, 0))
        if as_query:
            vectors, more = vectors * (self.longest / length)[:, None], np.zeros(len(vectors))
        seen = np.column_stack([vectors, more]) @ self.axes[curve]
        place = np.stack([np.searchsorted(r, v) / len(r) for r, v in zip(self.ranks[curve], seen.T, strict=True)], axis=1)
        return hilbert_keys(((place * 0.75 + self.shifts[curve] * 0.25) * (2**BITS - 1)).astype(np.int64))

    def cells(self, vectors: np.ndarray, curve: int, as_query: bool = False) -> np.ndarray:
        return np.searchsorted(self.edges[curve], self.keys(vectors, curve, as_query), side="right")


def fit(sample: np.ndarray, longest: float, curves: int, cells: int, seed: int = 0) -> Curves:
    draw = np.random.default_rng(seed)
    axes = np.stack([np.linalg.qr(draw.normal(size=(sample.shape[1] + 1, PROJECTIONS)))[0] for _ in range(curves)])
    more = np.sqrt(np.maximum(longest**2 - (sample**2).sum(axis=1), 0))
    ranks = np.sort(np.einsum("nd,cdp->cpn", np.column_stack([sample, more]), axes), axis=2)
    out = Curves(longest, axes, ranks, draw.random((curves, PROJECTIONS)), [])
    for c in range(curves):
        out.edges.append(np.quantile(out.keys(sample, c, False), np.arange(1, cells) / cells))
    return out


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = (vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors).flatten()
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def best(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.Table:
    """The ``k`` largest inner products of each query, ties to the smaller id, itself left out."""
    out = [], [], []
    for start in range(0, len(queries), 256):
        part = queries[start : start + 256]
        near = part @ vectors.T
        near[query_ids[start : start + 256, None] == ids[None, :]] = -np.inf
        last = np.partition(near, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(part), -1e300)
        slack = 1e-12 * np.abs(part).sum(axis=1) * np.abs(vectors).max(initial=0)
        for i, q in enumerate(part):
            at = np.flatnonzero(near[i] >= max(last[i] - slack[i], -1e300))
            score = (vectors[at] * q).sum(axis=1)  # summed alike for each pair, so that equal vectors tie
            order = np.lexsort([ids[at], -score])[:k]
            out[0].append(np.full(len(order), query_ids[start + i]))
            out[1].append(ids[at][order])
            out[2].append(score[order])
    columns = [np.concatenate([np.zeros(0, t), *x]) for x, t in zip(out, (np.int64, np.int64, np.float64), strict=True)]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, queries: str, k: int = 20, curves: int = 14, cells: int = 40, reach: int = 2,
            sample_size: int = 20_000, most_in_cell: int = 20_000) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for each row of ``vectors`` that fits ``queries``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` is a condition on ``vec_id``.  Ranks,
    shifts and cell edges come from about ``sample_size`` vectors; every vector is indexed.  A cell
    holds about 200 vectors or more, so up to a thousand vectors are searched exhaustively.  Cells of
    more than ``most_in_cell`` vectors are split, and a query visits all parts.

    Vectors that are null, zero or hold a null or non-finite component take no part, nor do those of
    another length than most.  Of rows that share a ``vec_id``, one takes part.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), numbers.alias("v")).filter(usable & F.col("id").isNotNull())
    rows = rows.groupBy("id").agg(F.min("v").alias("v"))
    size = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if size is None:
        return vectors.sparkSession.createDataFrame([], schema)
    dimensions, count = size
    rows = rows.filter(F.size("v") == dimensions)
    longest = rows.agg(F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)))).first()[0]
    drawn = rows.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * min(1.0, sample_size / count))
    sample = _matrix(drawn.limit(2 * sample_size).toArrow().column("v"))
    cells = max(1, min(cells, count // 200)) if len(sample) else 1
    index = fit(sample if len(sample) else np.ones((1, dimensions)), longest, curves if cells > 2 * reach + 1 else 1, cells)
    parts = count // cells // most_in_cell + 1

    def home(ids: pa.Array, v: pa.Array) -> pa.Array:
        x, part = _matrix(v), ids.to_numpy() % parts
        return _places([index.cells(x, c) * parts + part for c in range(len(index.edges))], len(x))

    def visits(v: pa.Array) -> pa.Array:
        x, out = _matrix(v), []
        for c in range(len(index.edges)):
            own = index.cells(x, c, as_query=True).clip(reach, max(cells - 1 - reach, reach))
            out.append([own + step for step in range(-reach, reach + 1)])
        # Cells beyond the last hold nothing.
        lists = [[c * (cells + 2 * reach + 1) * parts + int(cell[i]) * parts + p for c, near in enumerate(out)
                  for cell in near for p in range(parts)] for i in range(len(x))]
        return pa.array(lists, pa.list_(pa.int64()))

    def _places(found: list[np.ndarray], n: int) -> pa.Array:
        width = (cells + 2 * reach + 1) * parts
        flat = np.stack([c * width + f for c, f in enumerate(found)], axis=1).astype(np.int64)
        return pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * len(found), flat.ravel())

    def search(group: pa.Table) -> pa.Table:
        asks = group.column("asks").to_numpy()
        ids, x = group.column("id").to_numpy(), _matrix(group.column("v"))
        return best(ids[~asks], x[~asks], ids[asks], x[asks], k)

    lies = rows.select("id", "v", F.lit(False).alias("asks"), F.explode(F.arrow_udf(home, "array<long>")("id", "v")).alias("place"))
    asks = rows.withColumn("vec_id", F.col("id")).filter(queries).select(
        "id", "v", F.lit(True).alias("asks"), F.explode(F.arrow_udf(visits, "array<long>")("v")).alias("place"))
    found = lies.unionByName(asks).groupBy("place").applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")

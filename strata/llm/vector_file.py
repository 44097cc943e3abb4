"""Exact top-k search with a vector-approximation file.

The file holds, for blocks of vectors, a small cell number per component beside
the exact values. For a query, one pass over the cells bounds every inner
product from both sides; exact vectors are then read from the highest upper
bound down, until no bound that is left can reach the kth best score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import work_root

CELLS = 64
ROWS_A_BLOCK = 8192
QUERIES_A_BLOCK = 2048
_BLOCK = "dim int, block long, ids binary, exact binary, low binary, step binary, cells binary"


def whole_components(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component; null if the vector or any component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def narrowed(numbers: np.ndarray) -> np.ndarray:
    """The same whole numbers in as few bytes as hold all of them."""
    low, high = int(numbers.min(initial=0)), int(numbers.max(initial=0))
    return numbers.astype(next(t for t in ("<i1", "<i2", "<i4", "<i8") if np.iinfo(t).min <= low and high <= np.iinfo(t).max))


def _vectors(data: bytes, rows: int, dim: int) -> np.ndarray:
    """The inverse of ``narrowed`` for a block of vectors."""
    return np.frombuffer(data, f"<i{len(data) // (rows * dim) if data else 8}").reshape(rows, dim)


def _pack(table: pa.Table, with_cells: bool) -> pa.Table:
    """One block of vectors as one row."""
    table = table.combine_chunks()
    dim, n = table["dim"][0].as_py(), table.num_rows
    ids = table["vec_id"].to_numpy()
    exact = table["parts"].combine_chunks().flatten().to_numpy().reshape(n, dim) if n else np.zeros((0, dim), np.int64)
    if len(np.unique(ids)) < n:  # equal rows are all in one block, and count once
        rows = np.unique(np.hstack([ids[:, None], exact]), axis=0)
        ids, exact = np.ascontiguousarray(rows[:, 0]), np.ascontiguousarray(rows[:, 1:])
    low = exact.min(axis=0)
    step = np.maximum(1, -(-(exact.max(axis=0) - low + 1) // CELLS))
    cells = ((exact - low) // step).astype(np.uint8) if with_cells else np.zeros(0, np.uint8)
    row = {"dim": dim, "block": table["block"][0].as_py(), "ids": ids.tobytes(), "exact": narrowed(exact).tobytes(),
           "low": low.tobytes(), "step": step.tobytes(), "cells": cells.tobytes()}
    return pa.Table.from_pylist([row], schema=pa.schema([
        ("dim", pa.int32()), ("block", pa.int64()), *[(c, pa.binary()) for c in ("ids", "exact", "low", "step", "cells")]]))


def approximation_file(vectors: DataFrame, rows: int, with_cells: bool = True) -> tuple[DataFrame, int]:
    """Blocks of at most about ``rows`` vectors, and their number. ``vectors`` has vec_id and parts (whole numbers)."""
    blocks = max(1, math.ceil(vectors.count() / rows))
    keyed = vectors.select("vec_id", "parts", F.size("parts").alias("dim"),
                           F.pmod(F.xxhash64("vec_id", "parts"), F.lit(blocks)).alias("block"))
    return keyed.groupBy("dim", "block").applyInArrow(lambda t: _pack(t, with_cells), _BLOCK), blocks


def best_in_block(query: np.ndarray, own: int, ids: np.ndarray, exact: np.ndarray, upper: np.ndarray,
                  lower: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The k best (score, vec_id) of a block, reading exact vectors by falling upper bound."""
    left = np.flatnonzero(ids != own)
    if not len(left):
        return []
    if len(left) > k:
        certain = np.partition(lower[left], len(left) - k)[len(left) - k]
        left = left[upper[left] >= certain]
    left = left[np.argsort(-upper[left], kind="stable")]
    best: list[tuple[int, int]] = []
    for at in range(0, len(left), 64):
        if len(best) == k and upper[left[at]] < -best[-1][0]:
            break
        read = left[at: at + 64]
        best = sorted(best + list(zip((-(exact[read] @ query)).tolist(), ids[read].tolist(), strict=True)))[:k]
    return [(-s, i) for s, i in best]


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's k largest inner products: query_id, rank, vec_id, score.

    Both tables have vec_id and parts, an array of whole numbers. Vectors are
    compared if they have as many components, and a query isn't compared with
    its own vec_id. Equal scores go to the smaller vec_id. Rows whose parts are
    null take no part, and repeated rows count once. An empty table gives no
    rows. Inner products must fit 64 bits.
    """
    work_root(vectors.sparkSession)
    vectors = vectors.where("vec_id is not null and parts is not null")
    queries = queries.where("vec_id is not null and parts is not null")
    file, blocks = approximation_file(vectors, ROWS_A_BLOCK)
    asked, _ = approximation_file(queries, QUERIES_A_BLOCK, with_cells=False)
    # Every block of queries visits every block of vectors. It comes after that block in the same partition,
    # so neither is copied into a joined row or broadcast.
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    visits = asked.withColumn("block", every).withColumn("visits", F.lit(True))
    rows = file.withColumn("visits", F.lit(False)).unionByName(visits).repartition("dim", "block").sortWithinPartitions(
        "dim", "block", "visits")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here = None
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                dim, block_ids = row["dim"], np.frombuffer(row["ids"], np.int64)
                block = _vectors(row["exact"], len(block_ids), dim)
                if not row["visits"]:
                    here, ids, exact = (dim, row["block"]), block_ids, block
                    low, step = np.frombuffer(row["low"], np.int64), np.frombuffer(row["step"], np.int64)
                    cells = np.frombuffer(row["cells"], np.uint8).reshape(len(ids), dim).astype(np.float64)
                    continue
                if here != (dim, row["block"]):
                    continue  # no vector of this block has as many components
                query_ids, asked = block_ids, block.astype(np.int64)
                found: list[tuple[int, int, int]] = []
                for at in range(0, len(asked), 256):
                    part = asked[at: at + 256].astype(np.float64)
                    base = cells @ (part * step).T + part @ low
                    reach = part * (step - 1)
                    # rounding of large products must not cut a bound short
                    slack = 1e-12 * dim * np.abs(part).max(initial=0) * max(np.abs(low).max(initial=0), (step * CELLS).max(initial=0))
                    upper = base + np.maximum(reach, 0).sum(axis=1) + slack
                    lower = base + np.minimum(reach, 0).sum(axis=1) - slack
                    for j in range(len(part)):
                        own = int(query_ids[at + j])
                        found += [(own, i, s) for s, i in
                                  best_in_block(asked[at + j], own, ids, exact, upper[:, j], lower[:, j], k)]
                columns = zip(*found, strict=True) if found else [[]] * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    near = rows.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")

"""Helpers for rows that belong together: whole groups within a task, equal rows, and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import work_root


def whole_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups, and the bounds of the groups in each. Rows come sorted by the keys, which hold no null."""
    waiting: list[pa.RecordBatch] = []

    def bounds(table: pa.Table) -> np.ndarray:
        changed = np.zeros(max(0, table.num_rows - 1), dtype=bool)
        for k in keys:
            values = table[k].to_numpy()
            changed |= values[1:] != values[:-1]
        return np.concatenate([[0], np.flatnonzero(changed) + 1, [table.num_rows]])

    def key(batch: pa.RecordBatch, row: int) -> list:
        return [batch.column(k)[row].as_py() for k in keys]

    for batch in batches:
        if not batch.num_rows:
            continue
        if waiting and key(waiting[-1], -1) == key(batch, batch.num_rows - 1) == key(batch, 0):
            waiting.append(batch)  # one group goes on through the whole batch
            continue
        table = pa.Table.from_batches([*waiting, batch]).combine_chunks()
        at = bounds(table)
        if len(at) > 2:
            yield table.slice(0, at[-2]), at[:-1]
        waiting = table.slice(at[-2]).combine_chunks().to_batches()
    if waiting:
        table = pa.Table.from_batches(waiting).combine_chunks()
        yield table, bounds(table)


def row_key(docs: DataFrame) -> Column:
    """A number that follows from all of a row's values, so that only equal rows share it."""
    values = [F.col(f"`{c}`") for c in docs.columns]
    return F.xxhash64(F.array(*(v.isNull() for v in values)), *values)


def number_rows(docs: DataFrame) -> DataFrame:
    """Each row whole as _doc, its key as _row, and as _copy a number from 1 on among equal rows."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return docs.select(whole.alias("_doc"), row_key(docs).alias("_row")).withColumn(
        "_copy", F.row_number().over(Window.partitionBy("_row").orderBy("_row")))


def unused_name(docs: DataFrame, name: str) -> str:
    """The name with as many underscores before it as it takes to differ from all columns."""
    while name.lower() in [c.lower() for c in docs.columns]:
        name = f"_{name}"
    return name


def connected(edges: DataFrame) -> DataFrame:
    """The smallest id that each id of an edge list (a, b) is connected with: id, component.

    Every round ties the larger neighbours of an id to its smallest neighbour,
    then the smaller ones (large-star and small-star), until each component is
    a star. Rounds grow with the logarithm of the longest chain.
    """
    work_root(edges.sparkSession)
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        seen = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
        # an id that is its neighbours' smallest keeps them; the others hand theirs on
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")
        ).select("e.*").where("a != b")
        edges = small.distinct().checkpoint()

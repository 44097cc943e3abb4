"""Sums of arrays over a whole table, without more than a line of each array per task in one place."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def summed_arrays(column: DataFrame, add: Callable[[pa.Array], dict[int, np.ndarray]], kind: type) -> dict[int, np.ndarray]:
    """What ``add`` makes of each batch of a one-column table, summed over all batches: two-dimensional arrays by key.

    Tasks first add up their own batches. Then each line of an array is summed
    by itself. Only the sums come to the driver.
    """

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, part in add(batch.column(0)).items():
                sums[key] = sums[key] + part if key in sums else part
        for key, array in sums.items():
            yield pa.RecordBatch.from_pydict({
                "array": pa.array([key] * len(array), pa.int32()), "line": pa.array(range(len(array)), pa.int32()),
                "sums": pa.array([line.astype(kind).tobytes() for line in array], pa.binary())})

    def across(table: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(x, kind) for x in table["sums"].to_pylist()], axis=0, dtype=kind)
        return table.slice(0, 1).set_column(2, "sums", [pa.array([total.tobytes()], pa.binary())])

    schema = "array int, line int, sums binary"
    rows = sorted(column.mapInArrow(within, schema).groupBy("array", "line").applyInArrow(across, schema).collect())
    return {key: np.array([np.frombuffer(r["sums"], kind) for r in rows if r["array"] == key]) for key in {r["array"] for r in rows}}

"""Fixed-size arrays folded over all rows of a table."""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICES = 64
FILTER_BITS = 1 << 25


def folded(rows: DataFrame, size: int, fill: Callable, merge: np.ufunc, dtype: type = np.int64) -> np.ndarray:
    """Fold a table into one array of ``size`` numbers (a multiple of 64).

    ``fill(array, batches)`` enters a task's rows into an array of zeros;
    ``merge`` then combines the tasks' arrays, slice by slice. What reaches the
    driver has the array's size, whatever the number of rows.
    """

    def partial(batches):
        out = np.zeros(size, dtype=dtype)
        fill(out, batches)
        parts = [(i, p.tobytes()) for i, p in enumerate(out.reshape(SLICES, -1)) if p.any()]
        if parts:
            yield pa.record_batch({"part": [i for i, _ in parts], "data": [p for _, p in parts]})

    def combine(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                new = np.frombuffer(data, dtype=dtype)
                sums[part] = merge(sums[part], new) if part in sums else new
        if sums:
            yield pa.record_batch({"part": list(sums), "data": [s.tobytes() for s in sums.values()]})

    schema = "part long, data binary"
    out = np.zeros((SLICES, size // SLICES), dtype=dtype)
    for row in rows.mapInArrow(partial, schema).repartition(SLICES, "part").mapInArrow(combine, schema).collect():
        out[row.part] = np.frombuffer(row.data, dtype=dtype)
    return out.ravel()


def _place(ids: np.ndarray) -> np.ndarray:
    spread = ids.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (spread >> np.uint64(64 - FILTER_BITS.bit_length() + 1)).astype(np.int64)


def maybe_in(ids: DataFrame) -> Callable[[Column], Column]:
    """A test that holds for every id in ``ids`` (one long column) and for few others.

    It lets a join drop most rows without a partner before they are shuffled.
    The filter is a bitmap of fixed size; with very many ids it only lets more
    rows pass.
    """

    def fill(out, batches):
        for batch in batches:
            place = _place(batch.column(0).drop_null().to_numpy(zero_copy_only=False))
            np.bitwise_or.at(out, place >> 3, np.left_shift(1, place & 7).astype(np.uint8))

    bitmap = ids.sparkSession.sparkContext.broadcast(folded(ids, FILTER_BITS >> 3, fill, np.bitwise_or, np.uint8))

    @F.pandas_udf("boolean")
    def test(ids: pd.Series) -> pd.Series:
        place = _place(ids.to_numpy())
        return pd.Series(((bitmap.value[place >> 3] >> (place & 7)) & 1).astype(bool))

    return lambda column: test(F.coalesce(column, F.lit(0)))

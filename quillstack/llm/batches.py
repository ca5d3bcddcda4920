"""Helpers the text operators share: streaming rows through Python, and sampling."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Texts handed to a row function at once. A slice is what a task holds as
#: Python strings besides the Arrow batch it came from.
SLICE_ROWS = 256


def map_slices(frame: DataFrame, schema: str, rows: Callable[[list[list]], Iterable[tuple]]) -> DataFrame:
    """Apply ``rows`` to slices of ``frame`` given as one list per column.

    ``rows`` returns the output rows of a slice as tuples in ``schema`` order.
    Rows stay in the partition they are in, so nothing is shuffled.
    """
    struct = StructType.fromDDL(schema)
    arrow = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                out = list(rows([column.to_pylist() for column in part.columns]))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values, field.type) for values, field in zip(zip(*out), arrow)], schema=arrow)

    return frame.mapInArrow(run, struct)


def text_slices(batches: Iterable[pa.RecordBatch], most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``most_bytes`` of the column ``text`` each, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype("int64")
        slices = (sizes.cumsum() - sizes) // most_bytes
        starts = np.flatnonzero(np.diff(slices, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def hashed_sample(frame: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``frame`` (all, if it has no more), chosen by a hash of ``key``."""
    share = rows / max(frame.count(), 1)
    if share >= 1:
        return frame
    return frame.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)))


def keep_rows(frame: DataFrame, wanted: Callable[[list[str | None]], list[bool]]) -> DataFrame:
    """The rows of ``frame`` whose ``text`` passes ``wanted``, which judges a slice of texts."""
    at = frame.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                yield part.filter(pa.array(wanted(part.column(at).to_pylist()), pa.bool_()))

    return frame.mapInArrow(run, frame.schema)

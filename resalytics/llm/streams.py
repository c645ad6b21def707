"""Sorted partitions read row by row in Python, without holding more than a batch of them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa

ROWS_OUT = 1000


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def batches_of(rows: Iterable[tuple], **columns: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Arrow batches of at most `ROWS_OUT` rows with these columns."""
    rows = iter(rows)
    while some := list(islice(rows, ROWS_OUT)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(zip(*some), columns.values())], list(columns)
        )

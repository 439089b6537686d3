"""Whole groups from Arrow batches that are sorted by a key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups with the borders of their groups; a group may span batches."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        values = table[key].to_numpy()
        borders = np.r_[0, np.flatnonzero(values[1:] != values[:-1]) + 1]
        last = int(borders[-1]) if len(values) else 0
        if last:
            yield table.slice(0, last), borders
        rest = table.slice(last)
    if rest is not None and len(rest):
        yield rest, np.array([0, len(rest)])

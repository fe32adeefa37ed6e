"""Rows of a sorted partition in pieces that never cut a group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Tables of about `rows` rows, cut only where `key` changes; a larger group is one table.

    The batches must hold the rows of each key next to each other, and no NULL keys.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) < rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table[key].combine_chunks()
        last = len(table) - 1
        same = np.flatnonzero(~np.asarray(pa.compute.equal(keys, keys[last]).to_numpy(zero_copy_only=False)))
        cut = int(same[-1]) + 1 if len(same) else 0
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)

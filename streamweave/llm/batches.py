"""Keep the rows of one key together while reading sorted Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 1 << 16) -> Iterator[pa.Table]:
    """Re-cut batches sorted by an integer `key` so that no key spans two tables.

    Tables have about `rows` rows, or one key's rows where a key has more.
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in (whole.slice(at, rows) for whole in batches for at in range(0, whole.num_rows, rows)):
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if count + len(keys) >= rows:
            if held and held[-1].column(key)[-1].as_py() != keys[0]:
                yield pa.Table.from_batches(held)
                held, count = [], 0
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held, count, batch = [], 0, batch.slice(cut)
        held.append(batch)
        count += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)

"""Arrow arrays from per-row Python results."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa


def lists_of_ids(rows: Iterable[np.ndarray]) -> pa.ListArray:
    """One 32-bit integer list per row, packed without a Python object per number."""
    rows = [np.asarray(r, dtype=np.int32) for r in rows]
    offsets = np.zeros(len(rows) + 1, dtype=np.int32)
    np.cumsum([len(r) for r in rows], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *rows])))


def rows_of_ids(column: pa.ListArray) -> Iterable[np.ndarray]:
    """The integer list of each row as a NumPy view; null rows are empty."""
    offsets = column.offsets.to_numpy()
    values = column.values.to_numpy(zero_copy_only=False)
    return (values[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True))

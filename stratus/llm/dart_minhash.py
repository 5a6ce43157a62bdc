"""Weighted MinHash by darts.

Each unit of an element's weight owns a strip on which darts fall at random
times, one per unit of time on average. The times and targets come from hashes,
so equal strips get equal darts in every document. A dart belongs to one of the
signature's coordinates, and each coordinate keeps its earliest dart. Two
documents share a coordinate with the probability of their weighted Jaccard
similarity. A long document needs only its earliest darts, so the work grows
with its length plus the signature's, not with their product.
"""

from __future__ import annotations

import math

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_HALF, _LOW, _NONE = np.uint64(32), np.uint64(2**32 - 1), np.uint64(2**64 - 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly: an invertible hash of shifts and multiplications."""
    x = (x ^ (x >> _HALF)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _HALF)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> _HALF)


def strips(elements: np.ndarray) -> np.ndarray:
    """One hash per unit of weight: the first, second, ... occurrence of equal elements get different ones."""
    ordered = np.sort(elements)
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    first = np.maximum.accumulate(np.where(new, np.arange(len(ordered)), 0))
    nth = (np.arange(len(ordered)) - first).astype(np.uint64)
    return mix(ordered + nth * _ODD)


def signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """The signature of each non-empty array of strips, as rows of ``size`` dart hashes."""
    best = np.full((len(sets), size), _NONE, np.uint64)
    until = size * (math.log(size) + 2.5) / np.array([len(s) for s in sets], np.float64)
    rows = np.arange(len(sets))
    while len(rows):
        _throw([sets[i] for i in rows], rows, until[rows], best)
        rows = rows[(best[rows] == _NONE).any(axis=1)]
        until[rows] *= 2
    return best & _LOW


def _throw(sets: list[np.ndarray], rows: np.ndarray, until: np.ndarray, best: np.ndarray) -> None:
    """Throw each strip's darts up to its document's time ``until`` and keep the earliest of every coordinate."""
    counts = [len(s) for s in sets]
    size, flat = np.uint64(best.shape[1]), best.reshape(-1)
    state, row, left = np.concatenate(sets), np.repeat(rows * int(size), counts), np.repeat(until, counts)
    end = left.copy()
    while len(state):
        state = mix(state + _ODD)
        # The upper bits give the wait for the next dart, the lower ones its coordinate and name.
        left = left + np.log(((state >> _HALF) + 0.5) * 2.0**-32)
        early = np.flatnonzero(left > 0)
        state, row, left, end = state[early], row[early], left[early], end[early]
        dart = state & _LOW
        time = (end - left).astype(np.float32).view(np.uint32).astype(np.uint64)
        np.minimum.at(flat, row + ((dart * size) >> _HALF).view(np.int64), (time << _HALF) | dart)

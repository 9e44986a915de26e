"""NumPy helpers for rows of different lengths stored end to end."""

from __future__ import annotations

import numpy as np


def starts_of(lengths: np.ndarray) -> np.ndarray:
    """Where each row begins when rows of these lengths lie end to end, and the total last."""
    out = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``values[start:start + length]``, end to end."""
    ends = starts_of(lengths)
    shift = np.repeat(starts - ends[:-1], lengths)
    return values[np.arange(ends[-1]) + shift]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mixing step (the finaliser of SplitMix64)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of each row, row after row, and how many each has."""
    row = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    order = np.argsort(row << np.uint64(44) | hashes >> np.uint64(20))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.bincount(row[new].astype(np.int64), minlength=len(counts))

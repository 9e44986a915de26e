"""Words of many texts at once, as 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Hashing works on the joined UTF-8 bytes of a batch with a few NumPy calls, so no Python
object is made for a word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ringcorpus.llm.ragged import mix, starts_of

BASE = 0x9E3779B97F4A7C15  # odd, so that its powers can be divided by
INVERSE = pow(BASE, -1, 1 << 64)


class Words(NamedTuple):
    hashes: np.ndarray  # of every word, text after text
    counts: np.ndarray  # words in each text
    begins: np.ndarray  # of each word, in bytes of data
    ends: np.ndarray
    data: np.ndarray  # the texts' bytes


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def split_words(texts: pa.Array, lower: bool = False, plain: bool = False) -> Words:
    """The words of each text; null texts have none. ``lower`` ignores the case of A to Z; ``plain``
    also takes ASCII punctuation and control characters for white space."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0]: offsets[-1]] if buffer and len(texts) else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if texts.null_count:  # a null may still cover bytes
        lengths = np.where(np.asarray(texts.is_valid()), np.diff(offsets), 0)
        data = np.concatenate([data[a: a + n] for a, n in zip(offsets, lengths)] or [data])
        offsets = starts_of(lengths)
    if lower or plain:
        table = np.arange(256, dtype=np.uint8)
        table[65:91] += 32
        if plain:
            table[[i for i in range(128) if not chr(i).isalnum()]] = 32
        data = table[data]
    inside = (data != 32) & ((data < 9) | (data > 13))
    first = np.zeros(len(data) + 1, bool)
    first[offsets[:-1]] = True
    first[-1] = False
    begins = np.flatnonzero(inside & (first[:-1] | ~np.concatenate(([False], inside[:-1]))))
    last = np.zeros(len(data) + 1, bool)
    last[offsets[1:]] = True
    ends = np.flatnonzero(inside & (last[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    values = mix(np.arange(1, 257, dtype=np.uint64))[data] * powers(BASE, len(data))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
    hashes = mix((sums[ends] - sums[begins]) * powers(INVERSE, len(data) + 1)[begins])
    counts = np.diff(np.searchsorted(begins, offsets))
    return Words(hashes, counts, begins, ends, data)


def slices(texts: pa.Array, size: int = 2_000_000) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of a column with at most ``size`` bytes, or one longer text; with their positions."""
    lengths = texts.cast(pa.large_binary())
    offsets = np.frombuffer(lengths.buffers()[1], np.int64)[lengths.offset: lengths.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield at, texts.slice(at, end - at)
        at = end


def runs(words: Words, length: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every ``length`` consecutive words of one text, and each text's number of them.

    With ``short``, a text of fewer words (but at least one) gives one run of all its words."""
    counts = np.maximum(words.counts - length + 1, 0)
    row = np.repeat(np.arange(len(words.counts)), words.counts)
    starts = starts_of(words.counts)
    place = np.arange(len(row)) - starts[row]
    whole = np.flatnonzero(place <= words.counts[row] - length)
    out = np.zeros(len(whole), np.uint64)
    for k in range(length):
        out = (out + words.hashes[whole + k]) * np.uint64(BASE)
    out = mix(out)
    if not short or not len(row):
        return out, counts
    few = np.flatnonzero((words.counts > 0) & (words.counts < length))
    extra = np.zeros(len(few), np.uint64)
    for k in range(length - 1):
        on = words.counts[few] > k
        extra[on] = (extra[on] + words.hashes[starts[few[on]] + k]) * np.uint64(BASE)
    out = np.insert(out, starts_of(counts)[few], mix(extra + np.uint64(1)))
    counts[few] = 1
    return out, counts

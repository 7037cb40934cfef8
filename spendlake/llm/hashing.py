"""Hashes of words and of runs of words, for many texts at once with numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MIX = np.uint64(0xBF58476D1CE4E5B9)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_AT_ONCE = 1 << 20


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * _MIX
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and where each begins (one more at the end); null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string()).combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


@dataclass
class Words:
    """Words (runs of bytes other than ASCII white space) of consecutive texts."""

    hashes: np.ndarray  # of each word
    first: np.ndarray   # index of each text's first word, and the number of words
    text: np.ndarray    # index of each word's text

    @classmethod
    def of(cls, texts: pa.ChunkedArray) -> Words:
        data, at = text_bytes(texts)
        solid = ~_SPACE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[at] = True
        begin = solid.copy()
        begin[1:] &= ~solid[:-1] | edge[1:-1]
        end = solid.copy()
        end[:-1] &= ~solid[1:] | edge[1:-1]
        starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
        first = np.searchsorted(starts, at)
        return cls(_word_hashes(data, starts, ends), first,
                   np.repeat(np.arange(len(at) - 1), np.diff(first)))

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the `n` words from each word on, and whether they lie in one text."""
        size = max(0, len(self.hashes) - n + 1)
        h = np.zeros(size, np.uint64)
        for i in range(n):
            h = h * _BASE + self.hashes[i:i + size]
        return mixed(h), self.text[:size] == self.text[n - 1:n - 1 + size]


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _AT_ONCE)))
        s, length = starts[i:j], ends[i:j] - starts[i:j]
        where = np.cumsum(length) - length
        inside = np.arange(length.sum()) - np.repeat(where, length)
        powers = np.cumprod(np.full(length.max(), _BASE))
        value = _BYTE[data[inside + np.repeat(s, length)]] * powers[inside]
        out[i:j] = np.add.reduceat(value, where)
        i = j
    return mixed(out)

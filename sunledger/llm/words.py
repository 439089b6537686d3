"""Vectorised word splitting and hashing of Arrow text columns, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
CHUNK_BYTES = 1 << 21
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64

_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SPACES)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def _powers_of(base: int, size: int) -> np.ndarray:
    return _powers(base, 1 << max(21, int(size - 1).bit_length()))[:size]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each span, in time linear in the values and spans."""
    up, down = _powers_of(BASE, len(values) + 1), _powers_of(pow(BASE, -1, 1 << 64), len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class Texts(NamedTuple):
    """Some documents' UTF-8 bytes end to end: document d is ``data[offsets[d]:offsets[d + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def chunks(texts: pa.Array) -> Iterator[Texts]:
    """Cut a text column into runs of whole documents of about two megabytes; nulls are empty."""
    texts = (texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts).fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, at, data = texts.buffers()
    at = np.frombuffer(at, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + CHUNK_BYTES, "right")) - 1)
        last = min(last, len(texts))
        yield Texts(first, data[at[first] : at[last]], at[first : last + 1] - at[first])
        first = last


class Words(NamedTuple):
    """Words of some documents: document d has words ``offsets[d]`` to ``offsets[d + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def split_words(texts: Texts, lower: bool = False) -> Words:
    """Words are runs of bytes other than space and 0x09 to 0x0D; ``lower`` ignores the case of A-Z."""
    data = _LOWER[texts.data] if lower else texts.data
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = _IS_WORD[data]
    begins, ends = word[1:] & ~word[:-1], word[:-1] & ~word[1:]
    cuts = texts.offsets[1:-1]
    cuts = cuts[word[cuts] & word[cuts + 1]]  # a document's last word touches the next one's first
    begins[cuts] = ends[cuts] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    return Words(span_hashes(_BYTE_VALUES[data], starts, ends), starts, ends, np.searchsorted(starts, texts.offsets))


def byte_values(texts: Texts) -> np.ndarray:
    """One 64-bit value for each byte, to be hashed by span_hashes."""
    return _BYTE_VALUES[texts.data]


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` values, across document borders too; empty if there are fewer."""
    starts = np.arange(max(0, len(hashes) - size + 1))
    return span_hashes(hashes, starts, starts + size)


def group_of(offsets: np.ndarray) -> np.ndarray:
    """The document of each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))

"""Words of many texts at once: positions and 64-bit hashes as arrays, computed on bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
#: Words are hashed in pieces of this size, so that the tables of powers stay small.
HASH_BYTES = 1 << 17
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Everything below 128 but digits and lower-case letters.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not (48 <= b <= 57 or 97 <= b <= 122))
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(1).integers(0, 2**64, 256, dtype=np.uint64)


class Words(NamedTuple):
    """Words in order.  ``text`` is the position of a word's text in the list, ``start`` and
    ``end`` are offsets into ``joined``, in which a line end follows every text."""

    joined: np.ndarray
    text_end: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def text_blocks(batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches with a binary column ``text`` into pieces of about ``limit`` bytes of text,
    at least one row each, so that memory does not depend on the number of rows."""
    for batch in batches:
        if batch.num_rows:
            size = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
            piece = np.cumsum(size, dtype=np.int64) // limit
            cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                yield batch.slice(a, b - a)


def split_words(texts: list[bytes | None], separators: bytes = SPACES, lower: bool = True) -> Words:
    """Find the runs of bytes that are not ``separators``, lower-casing A-Z first if asked."""
    data = b"\n".join([t or b"" for t in texts] + [b""])
    joined = np.frombuffer(data.translate(LOWER) if lower else data, np.uint8)
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    edges = np.flatnonzero(np.diff(inside[joined], prepend=False, append=False))
    start, end = edges[::2], edges[1::2]
    text_end = np.cumsum([len(t or b"") + 1 for t in texts]) - 1 if texts else np.zeros(0, np.int64)
    return Words(joined, text_end, np.searchsorted(text_end, start), start, end)


@lru_cache(1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    one = np.ones(1, np.uint64)
    inverse = pow(_MULTIPLIER, -1, 2**64)
    return tuple(np.concatenate([one, np.multiply.accumulate(np.full(n - 1, m, np.uint64))]) for m in (_MULTIPLIER, inverse))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of every word, from running sums of byte values times powers."""
    out = np.empty(len(words.start), np.uint64)
    piece = words.end // HASH_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), len(out)] if len(out) else [0]
    for a, b in zip(cuts, cuts[1:]):
        first, last = words.start[a], words.end[b - 1]
        power, inverse = _powers(1 << max(18, int(last - first).bit_length()))
        total = np.zeros(last - first + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[words.joined[first:last]] * power[: last - first], out=total[1:])
        start, end = words.start[a:b] - first, words.end[a:b] - first
        out[a:b] = (total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64)
    return mixed(out)


def gathered(flat: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The slices ``flat[start : start + length]``, one after another."""
    before = np.cumsum(length) - length
    return flat[np.repeat(start - before, length) + np.arange(length.sum())]

"""White-space tokens of whole Arrow batches of text, as numpy arrays.

A token is a run of bytes other than space and ``\\t \\n \\v \\f \\r``; A-Z count as a-z. All texts of a
batch are handled together: one pass over the batch's bytes finds every token and gives it a 64-bit
hash, so no Python object is made per token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# One random 64-bit value per byte; upper-case letters share the value of their lower-case form.
_BYTE = np.random.default_rng(20_240_501).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]

_RADIX = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_RADIX, -1, 2**64)

# Batches are cut into pieces of about this many bytes, which bounds the arrays that callers work with.
PIECE_BYTES = 4 << 20

# Texts are hashed about this many bytes at a time, so that the working arrays stay within a core's cache.
HASHED_BYTES = 1 << 16


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@dataclass
class Tokens:
    """Tokens of consecutive texts: their hashes in order, and how many each text has."""

    hashes: np.ndarray
    counts: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.concatenate(([0], np.cumsum(self.counts)))


def _piece_tokens(data: np.ndarray, ends: np.ndarray, powers: np.ndarray, inverses: np.ndarray) -> Tokens:
    """Tokens of texts laid end to end in ``data``; text i ends before ``ends[i]``."""
    word = ~_SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    text_starts = np.concatenate(([0], ends[:-1]))
    inner = text_starts[(text_starts > 0) & (text_starts < len(data))]
    begins[inner] |= word[inner]  # a text's first token begins with the text
    stops = word.copy()
    stops[:-1] &= ~word[1:]
    stops[inner - 1] |= word[inner - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(stops)
    sums = np.cumsum(_BYTE[data] * powers[: len(data)], dtype=np.uint64)
    below = np.where(first > 0, sums[first - 1], np.uint64(0))
    hashes = mix((sums[last] - below) * inverses[first])
    return Tokens(hashes, np.diff(np.searchsorted(first, np.concatenate(([0], ends)))))


def tokenize(texts: pa.Array, piece_bytes: int = HASHED_BYTES) -> Tokens:
    """Tokens of every text of an Arrow string array; a null text has none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return Tokens(np.empty(0, np.uint64), np.empty(0, np.int64))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.empty(0, np.uint8)
    parts, i = [], 0
    longest = int(max(piece_bytes, np.diff(offsets).max(initial=0)))
    size = min(longest, int(offsets[-1] - offsets[0])) + 1
    powers, inverses = _powers(_RADIX, size), _powers(_INVERSE, size)
    while i < len(texts):
        # As many whole texts as fit in a piece, one at least.
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + piece_bytes, "right")) - 1)
        parts.append(_piece_tokens(data[offsets[i] : offsets[j]], offsets[i + 1 : j + 1] - offsets[i], powers, inverses))
        i = j
    return Tokens(np.concatenate([p.hashes for p in parts]), np.concatenate([p.counts for p in parts]))


def text_pieces(batch: pa.RecordBatch, column: int, piece_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts take about ``piece_bytes`` together, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    i = 0
    while i < len(sizes):
        before = ends[i - 1] if i else 0
        j = max(i + 1, int(np.searchsorted(ends, before + piece_bytes, "right")))
        yield batch.slice(i, j - i)
        i = j

"""Word hashes of whole Arrow text columns, computed with numpy over the raw UTF-8 bytes.

A word's hash is a polynomial in its bytes modulo 2**64, read off one running
sum per block, so no Python string is made.  Blocks end at separators: memory
is bounded by the block size and by the longest single word, not by the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_rng = np.random.default_rng(20240229)
_BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
for _upper in range(ord("A"), ord("Z") + 1):
    _BYTE_VALUE[_upper] = _BYTE_VALUE[_upper + 32]


def byte_set(separators: bytes) -> np.ndarray:
    """A 256-entry table that is True for bytes belonging to words."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Words between blanks and the control characters tab to carriage return.
SPACED_WORDS = byte_set(b" \t\n\x0b\x0c\r")
#: Words of letters and digits: every ASCII character that is neither ends a word.
LETTER_WORDS = byte_set(bytes(c for c in range(128) if not chr(c).isalnum()))


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS or len(_POWERS["up"]) < n:
        size = max(n, BLOCK_BYTES + 4096)
        _POWERS["up"] = _powers(size, _BASE)
        _POWERS["down"] = _powers(size, pow(_BASE, -1, 2**64))
    return _POWERS["up"], _POWERS["down"]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's start in them (nulls are empty)."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), starts - starts[0]
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``max_bytes`` of text (one row at least)."""
    _, starts = text_bytes(batch.column(column))
    row = 0
    while row < batch.num_rows:
        end = int(np.searchsorted(starts, starts[row] + max_bytes, side="right")) - 1
        end = min(max(end, row + 1), batch.num_rows)
        yield batch.slice(row, end - row)
        row = end


def word_spans(data: np.ndarray, starts: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of every word; words never cross from one row to the next."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = in_word[data]
    edge = inside[1:] != inside[:-1]
    cut = starts[1:-1]
    cut = np.unique(cut[(cut > 0) & (cut < len(data))])
    cut = cut[inside[cut] & inside[cut + 1]]
    bounds = np.flatnonzero(edge)
    if len(cut):
        bounds = np.sort(np.concatenate([bounds, cut, cut]))
    return bounds[0::2], bounds[1::2]


def cut_words(data: np.ndarray, starts: np.ndarray, inside: np.ndarray) -> tuple[pa.StringArray, np.ndarray]:
    """The words themselves, and each row's first index in them; ``inside`` marks the bytes that belong to words."""
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    texts = starts[starts < len(data)]
    begins[texts] = inside[texts]
    at = np.flatnonzero(begins)
    kept = data[inside]
    offsets = np.append(np.cumsum(inside, dtype=np.int32)[at] - 1, len(kept)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(kept))
    return words, np.searchsorted(at, starts)


def hash_words(column: pa.Array, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in row order, and each row's first index in them (A-Z as a-z)."""
    data, starts = text_bytes(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    begin, end = word_spans(data, starts, in_word)
    first = np.searchsorted(begin, starts)
    hashes = np.empty(len(begin), np.uint64)
    at = 0
    while at < len(begin):
        low = begin[at]
        to = max(int(np.searchsorted(end, low + BLOCK_BYTES, side="right")), at + 1)
        high = end[to - 1]
        up, down = _power_tables(int(high - low) + 1)
        total = np.zeros(int(high - low) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data[low:high]] * up[: high - low], out=total[1:])
        b, e = begin[at:to] - low, end[at:to] - low
        hashes[at:to] = mix((total[e] - total[b]) * down[b])
        at = to
    return hashes, first

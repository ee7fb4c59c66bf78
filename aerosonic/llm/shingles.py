"""Sets of word shingles as sorted 64-bit hashes, for whole batches of documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from aerosonic.llm.wordhash import SPACED_WORDS, hash_words, mix

_PLACE = np.random.default_rng(71).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, sorted within it, and each text's first index.

    A text with fewer words than a shingle has its whole word sequence as the
    only element; a text without words has none.
    """
    hashes, first = hash_words(texts, SPACED_WORDS)
    sizes = np.diff(first)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    rolled = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        rolled += padded[k : k + len(hashes)] * _PLACE[k]
    counts = np.where(sizes >= words, sizes - words + 1, np.minimum(sizes, 1))
    for row in np.flatnonzero((sizes > 0) & (sizes < words)):
        own = hashes[first[row] : first[row + 1]]
        rolled[first[row]] = np.append(own * _PLACE[: len(own)], _PLACE[63 - len(own)]).sum()
    starts = np.concatenate([[0], np.cumsum(counts)])
    take = np.arange(starts[-1]) + np.repeat(first[:-1] - starts[:-1], counts)
    elements = mix(rolled[take])
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        elements[a:b].sort()
    new = np.ones(len(elements), dtype=bool)
    new[1:] = elements[1:] != elements[:-1]
    new[starts[:-1][counts > 0]] = True
    return elements[new], np.concatenate([[0], np.cumsum(new)])[starts]


def set_fingerprints(elements: np.ndarray, first: np.ndarray) -> np.ndarray:
    """128 bits per set, equal for equal sets: two sums of scrambled elements."""
    out = np.zeros((len(first) - 1, 2), np.uint64)
    for half, salt in enumerate((0x5851F42D4C957F2D, 0x14057B7EF767814F)):
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(elements ^ np.uint64(salt)))])
        out[:, half] = total[first[1:]] - total[first[:-1]]
    return out

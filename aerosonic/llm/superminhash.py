"""SuperMinHash signatures of shingle sets, for whole batches of documents at once.

Each element visits the registers in its own random order; at its j-th visit it
offers the value j + r with r in [0, 1).  A register keeps the smallest offer.
Offers of one element are therefore correlated (a permutation of ranks), which
gives signatures of lower variance than independent hashes, and a document is
finished as soon as every register holds an offer below the next rank: long
documents need one to three visits per element instead of one per register.
"""

from __future__ import annotations

import numpy as np

from aerosonic.llm.wordhash import mix

_GOLDEN = 0x9E3779B97F4A7C15
_LOW = np.uint64(0xFFFFFFFF)
_EMPTY = np.uint64(2**64 - 1)


def signatures(elements: np.ndarray, first: np.ndarray, registers: int) -> np.ndarray:
    """One row of ``registers`` values (rank in the high half, r in the low) per document.

    ``elements`` holds all documents' 64-bit element hashes one after another,
    ``first`` each document's start in them plus the total.  Repeated elements
    change nothing.  Documents without elements keep the value 2**64 - 1.
    """
    documents = len(first) - 1
    out = np.full(documents * registers, _EMPTY, dtype=np.uint64)
    sizes = np.diff(first)
    owner = np.repeat(np.arange(documents) * registers, sizes)
    live = elements
    visited: list[np.ndarray] = []
    order = None
    for rank in range(registers):
        if not len(live):
            break
        draw = mix(live + np.uint64((rank + 1) * _GOLDEN % 2**64))
        place = rank + (((draw >> np.uint64(32)) * np.uint64(registers - rank)) >> np.uint64(32)).astype(np.int64)
        if order is None:
            register = place.copy()
            for earlier in range(rank - 1, -1, -1):
                register[register == visited[earlier]] = earlier
            visited.append(place)
        else:
            rows = np.arange(len(live))
            register = order[rows, place].astype(np.int64)
            order[rows, place] = order[:, rank]
        cell = owner + register
        useful = out[cell] == _EMPTY
        np.minimum.at(out, cell[useful], (draw[useful] & _LOW) | np.uint64(rank << 32))
        unfinished = (out.reshape(documents, registers) == _EMPTY).any(axis=1)
        keep = np.repeat(unfinished, sizes)
        if not keep.all():
            live, owner, sizes = live[keep], owner[keep], np.where(unfinished, sizes, 0)
            visited = [v[keep] for v in visited]
            if order is not None:
                order = order[keep]
        if rank == 3:
            order = np.tile(np.arange(registers, dtype=np.uint16), (len(live), 1))
            rows = np.arange(len(live))
            for earlier, place in enumerate(visited):
                order[rows, place], order[:, earlier] = order[:, earlier].copy(), order[rows, place].copy()
            visited = []
    return out.reshape(documents, registers)

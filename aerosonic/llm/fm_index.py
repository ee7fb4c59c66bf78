"""An FM-index over word codes: backward search through wavelet-matrix ranks, located by samples."""

from __future__ import annotations

import numpy as np

SAMPLE = 8


class FMIndex:
    """Finds phrases in a sequence of runs of word codes.

    ``codes`` holds runs of codes from 1 up, each run ended by a 0.  No phrase
    crosses a 0.  Suffixes are compared up to the end of their run.
    """

    def __init__(self, codes: np.ndarray, alphabet: int) -> None:
        size = len(codes)
        order = _suffix_order(codes)
        previous = codes[order - 1]
        self.last = previous
        counts = np.bincount(codes, minlength=alphabet + 1)
        self.before = np.concatenate([[0], np.cumsum(counts)])[:-1]
        self.levels = []
        self.zeros = []
        column = previous
        for bit in range(max(int(alphabet).bit_length(), 1) - 1, -1, -1):
            ones = (column >> bit) & 1
            self.levels.append(np.concatenate([[0], np.cumsum(ones, dtype=np.int32)]).astype(np.int32))
            self.zeros.append(size - int(self.levels[-1][-1]))
            column = np.concatenate([column[ones == 0], column[ones == 1]])
        # Run starts are always sampled, so locating never steps over a run's end.
        sampled = (order % SAMPLE == 0) | (previous == 0)
        self.sampled = sampled
        self.sample_rank = np.cumsum(sampled) - 1
        self.samples = order[sampled]

    def _rank(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each code occurs among the first ``at`` symbols of the transform."""
        low = np.zeros_like(at)
        for depth, (ones, zeros) in enumerate(zip(self.levels, self.zeros, strict=True)):
            bit = (codes >> (len(self.levels) - 1 - depth)) & 1 == 1
            at = np.where(bit, zeros + ones[at], at - ones[at])
            low = np.where(bit, zeros + ones[low], low - ones[low])
        return at - low

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase number, position) of every occurrence of equally long phrases, one per row."""
        number = np.arange(len(phrases))
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        for place in range(phrases.shape[1] - 1, -1, -1):
            code = phrases[number, place]
            low = self.before[code] + self._rank(code, low)
            high = self.before[code] + self._rank(code, high)
            found = low < high
            number, low, high = number[found], low[found], high[found]
        times = high - low
        rows = np.repeat(low - np.concatenate([[0], np.cumsum(times)])[:-1], times) + np.arange(times.sum())
        return np.repeat(number, times), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            done = self.sampled[rows]
            positions[pending[done]] = self.samples[self.sample_rank[rows[done]]] + steps
            pending, rows = pending[~done], rows[~done]
            code = self.last[rows]
            rows = self.before[code] + self._rank(code, rows)
            steps += 1
        return positions


def _suffix_order(codes: np.ndarray) -> np.ndarray:
    """Suffix positions in lexical order by prefix doubling; every 0 is a symbol of its own."""
    size = len(codes)
    ends = codes == 0
    rank = np.where(ends, np.cumsum(ends) - 1, codes.astype(np.int64) + int(ends.sum()))
    width = 1
    while True:
        following = np.full(size, -1, np.int64)
        following[: max(size - width, 0)] = rank[width:]
        key = rank * (size + int(codes.max(initial=0)) + 2) + following + 1
        order = np.argsort(key, kind="stable")
        new = np.ones(size, dtype=np.int64)
        new[1:] = key[order[1:]] != key[order[:-1]]
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(new) - 1
        if new.all():
            return order
        width *= 2

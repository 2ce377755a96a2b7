"""A compact trie of word pairs with quantised smoothed probabilities.

Both levels are ascending number sequences in Elias-Fano form: the low bits of
each number stand one after the other, the high bits only as how many numbers
share them. The first level holds the contexts and where each one's successors
begin. The second holds the successors. They are numbered within their context,
and each context begins above the one before it, so that the whole level
ascends. A pair is found by searching its context's range only. The levels can
be written to files and mapped into memory.
"""

from __future__ import annotations

import os

import numpy as np

CODE_STEP = 0.03  # of a base-10 logarithm; code 0 stands for a pair that isn't there
SUCCESSOR_BITS = 40


class EliasFano:
    """An ascending sequence of 64-bit numbers."""

    def __init__(self, low: np.ndarray, high: np.ndarray, n: int):
        self.low, self.high, self.n = low, high, n
        # Where each value of the high bits begins, read from the gaps between the ones.
        gaps = np.nonzero(np.unpackbits(high) == 0)[0]
        self.begin = np.concatenate([[0], gaps - np.arange(len(gaps))])

    @staticmethod
    def encode(values: np.ndarray) -> EliasFano:
        n, top = len(values), int(values[-1]) if len(values) else 0
        width = min(7, max(0, -(-((top // max(n, 1)).bit_length()) // 8)))
        high = (values >> np.uint64(8 * width)).astype(np.int64)
        bits = np.zeros((int(high[-1]) if n else 0) + n + 1, np.uint8)
        bits[high + np.arange(n)] = 1
        bits = np.append(bits, np.ones(-len(bits) % 8, np.uint8))
        low = values.astype("<u8").view(np.uint8).reshape(n, 8)[:, :width]
        return EliasFano(np.ascontiguousarray(low), np.packbits(bits), n)

    def _low(self, at: np.ndarray) -> np.ndarray:
        out = np.zeros(len(at), np.uint64)
        for byte in range(self.low.shape[1]):
            out |= self.low[at, byte].astype(np.uint64) << np.uint64(8 * byte)
        return out

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of the first number that isn't smaller, for each value; -1 if it isn't equal."""
        width = np.uint64(8 * self.low.shape[1])
        high = (values >> width).astype(np.int64)
        known = high < len(self.begin) - 1
        high = np.where(known, high, 0)
        rest = values & ((np.uint64(1) << width) - np.uint64(1))
        a, b = self.begin[high], np.where(known, self.begin[np.minimum(high + 1, len(self.begin) - 1)], 0)
        end = b
        while (open_ranges := np.nonzero(a < b)[0]).size:
            middle = (a[open_ranges] + b[open_ranges]) // 2
            smaller = self._low(middle) < rest[open_ranges]
            a, b = a.copy(), b.copy()
            a[open_ranges[smaller]] = middle[smaller] + 1
            b[open_ranges[~smaller]] = middle[~smaller]
        found = a < end
        found[found] = self._low(a[found]) == rest[found]
        return np.where(found, a, -1)


class PairTrie:
    """Successors of contexts with the code of each pair's smoothed probability."""

    def __init__(self, contexts: EliasFano, successors: EliasFano, codes: np.ndarray):
        self.contexts, self.successors, self.codes = contexts, successors, codes

    @staticmethod
    def build(contexts: np.ndarray, pairs: np.ndarray, counts: np.ndarray, totals: np.ndarray,
              backing: float) -> PairTrie:
        """From ascending context keys and ascending pairs (context's number, successor)."""
        context = (pairs >> np.uint64(SUCCESSOR_BITS)).astype(np.int64)
        share = np.log10(counts / (totals[context] + backing))
        codes = np.clip(np.rint(-share / CODE_STEP), 0, 254).astype(np.uint8) + np.uint8(1)
        return PairTrie(EliasFano.encode(contexts), EliasFano.encode(pairs), codes)

    def save(self, folder: str) -> None:
        for name, level in (("contexts", self.contexts), ("successors", self.successors)):
            np.save(os.path.join(folder, f"{name}-low.npy"), level.low)
            np.save(os.path.join(folder, f"{name}-high.npy"), level.high)
        np.save(os.path.join(folder, "codes.npy"), self.codes)

    @staticmethod
    def load(folder: str) -> PairTrie:
        """Map the levels into memory; pages are read as searches touch them."""

        def part(name: str) -> np.ndarray:
            return np.load(os.path.join(folder, f"{name}.npy"), mmap_mode="r")

        levels = [EliasFano(part(f"{name}-low"), part(f"{name}-high"), len(part(f"{name}-low")))
                  for name in ("contexts", "successors")]
        return PairTrie(*levels, part("codes"))

    def look_up(self, context: np.ndarray, successor: np.ndarray) -> np.ndarray:
        """Code of each pair of context key and successor; 0 if the pair isn't in the trie."""
        number = self.contexts.find(context)
        pair = (np.maximum(number, 0).astype(np.uint64) << np.uint64(SUCCESSOR_BITS)) | successor
        place = self.successors.find(pair)
        return np.where((number >= 0) & (place >= 0), self.codes[np.maximum(place, 0)]
                        if len(self.codes) else 0, 0).astype(np.uint8)


def share_of(codes: np.ndarray) -> np.ndarray:
    """The probability share that a code stands for."""
    table = np.concatenate([[0.0], 10 ** (-CODE_STEP * np.arange(255))])
    return table[codes]

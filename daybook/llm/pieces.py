"""Token ids of short pieces of text, encoded once by a tokenizer and then looked up."""

from __future__ import annotations

from array import array
from collections.abc import Callable

import numpy as np

MOST_PIECES = 400_000        # pieces remembered before the table starts anew


class PieceTable:
    """Remembers what ``encode`` gives for each different piece; natural text repeats most of them.

    ``encode`` turns a list of pieces into all their ids and how many each piece has. Only right where a tokenizer treats the pieces of a text independently of each other.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = MOST_PIECES):
        self.encode, self.most = encode, most
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def look_up(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces in order, and how many each piece has."""
        if len(self.rows) > self.most:
            self._forget()
        rows = self.rows
        new = [piece for piece in set(pieces) if piece not in rows]
        if new:
            ids, counts = self.encode(new)
            rows.update(zip(new, range(len(rows), len(rows) + len(new))))
            self.ends.frombytes((len(self.ids) + np.cumsum(counts, dtype=np.int64)).tobytes())
            self.ids.frombytes(ids.astype(np.uint32).tobytes())
        row = np.fromiter(map(rows.__getitem__, pieces), np.int64, len(pieces))
        ends = np.array(self.ends, np.int64)
        starts, counts = ends[row], np.diff(ends)[row]
        return np.array(self.ids, np.uint32)[ragged(starts, counts)], counts


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``start .. start + count``, one range after the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))

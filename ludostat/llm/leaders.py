"""The best few ids per key out of many offers, kept in numpy arrays."""

import numpy as np


class Leaders:
    """The ``size`` highest-scoring ids of each key; equal scores go by ascending id.

    ``least`` has the score that an id needs to enter a key's list.  It rises as
    the lists fill, so callers can leave out hopeless offers early.
    """

    def __init__(self, keys: int, size: int):
        self.size = size
        self.least = np.full(keys, np.iinfo(np.int64).min)
        self._offers = [(np.zeros(0, np.int64),) * 3]

    def offer(self, keys: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        self._offers.append((keys, scores, ids))

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Drop what can no longer be among the best; return keys, scores and ids in order."""
        keys, scores, ids = map(np.concatenate, zip(*self._offers))
        order = np.lexsort((ids, -scores, keys))
        keys, scores, ids = keys[order], scores[order], ids[order]
        place = np.arange(len(keys)) - np.searchsorted(keys, keys)
        last = place == self.size - 1
        self.least[keys[last]] = scores[last]
        kept = place < self.size
        self._offers = [(keys[kept], scores[kept], ids[kept])]
        return self._offers[0]

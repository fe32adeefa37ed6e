"""Token ids of spans of text, worked out once per worker and then looked up."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from relnorm.llm.spans import gathered, span_hashes

#: Spans whose ids a worker remembers before it starts afresh (about 40 bytes each).
REMEMBERED = 3_000_000
#: Takes hashes of new spans and the bytes of each; returns how many ids each has, and all ids.
Encode = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class RememberedIds:
    """Maps spans of a chunk to ids; `encode(codes, data, starts, ends)` is asked only for new ones."""

    def __init__(self, encode: Encode):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.codes = np.zeros(0, np.uint64)  # sorted
        self.first, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, codes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        count, ids = self.encode(codes, data, starts, ends)
        place = np.searchsorted(self.codes, codes)
        self.first = np.insert(self.first, place, np.cumsum(count) - count + len(self.ids))
        self.count = np.insert(self.count, place, count)
        self.codes = np.insert(self.codes, place, codes)
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all spans, one after the other, and the bounds between the spans' ids."""
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        codes, sample, span = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.codes) > REMEMBERED:
            self._forget()
        new = ~np.isin(codes, self.codes, assume_unique=True)
        if new.any():
            self._learn(codes[new], data, starts[sample[new]], ends[sample[new]])
        at = np.searchsorted(self.codes, codes)[span]
        count = self.count[at]
        return gathered(self.ids, self.first[at], count), np.concatenate([[0], np.cumsum(count)])

"""Hash tables of packed n-grams that look up whole arrays at once."""

from __future__ import annotations

import numpy as np

_EMPTY = np.uint64(2**64 - 1)
_ODD = np.uint64(0x9E3779B97F4A7C15)


class GramTable:
    """Positions of distinct 64-bit keys (none of them 2**64 - 1) by open addressing."""

    def __init__(self, keys: np.ndarray) -> None:
        bits = max(4, int(len(keys) * 2).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, _EMPTY)
        self.places = np.full(1 << bits, -1, np.int32)
        left = np.arange(len(keys))
        slots = self._slots(keys)
        while len(left):
            free = self.keys[slots] == _EMPTY
            self.keys[slots[free]] = keys[left[free]]  # of several keys, one stays
            done = self.keys[slots] == keys[left]
            self.places[slots[done]] = left[done]
            left, slots = left[~done], (slots[~done] + 1) & self.mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _ODD) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's position in the keys given at first, or -1."""
        slots = self._slots(keys)
        held = self.keys[slots]
        out = np.where(held == keys, self.places[slots], np.int32(-1))
        left = np.flatnonzero((held != keys) & (held != _EMPTY))
        slots = slots[left]
        while len(left):
            slots = (slots + 1) & self.mask
            held, wanted = self.keys[slots], keys[left]
            same = held == wanted
            out[left[same]] = self.places[slots[same]]
            go_on = ~same & (held != _EMPTY)
            left, slots = left[go_on], slots[go_on]
        return out

"""Maximal repeats in a set of byte strings, from a suffix array with common prefixes.

A maximal repeat is a string that occurs at least twice and whose occurrences all differ in what comes before and after
them. In the suffix array, the occurrences of a string lie together, so every repeat that can't go on to the right is an interval of
the common-prefix interval tree; those whose occurrences are also preceded by different bytes are maximal.
"""

from __future__ import annotations

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTES = (np.arange(1, 257, dtype=np.uint64) * _ODD) ** np.uint64(3)


def window_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from each place on."""
    if len(text) < size:
        return np.zeros(0, np.uint64)
    power, width, out, done = _BYTES[text], 1, None, 0
    while True:
        if size & width:
            part = power[done : done + len(text) - size + 1]
            out = part.copy() if out is None else _joined(out, part)
            done += width
        width *= 2
        if width > size:
            return out
        power = _joined(power[: -(width // 2)], power[width // 2 :])


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    both = first * _ODD
    both += second
    both ^= both >> np.uint64(31)
    return both


def _intervals(common: list[int]) -> np.ndarray:
    """Rows (length, first, last) of the interval tree; ``common[i]`` is the prefix that suffix ``i`` shares with the one before."""
    out, open_ = [], []
    for place, length in enumerate([*common, 0]):
        first = place - 1
        while open_ and open_[-1][0] > length:
            depth, first = open_.pop()
            out.append((depth, first, place - 1))
        if length and (not open_ or open_[-1][0] < length):
            open_.append((length, first))
    return np.array(out, np.int64).reshape(-1, 3)


def maximal_repeats(text: np.ndarray, begins: np.ndarray, ends: np.ndarray, least: int, owners: np.ndarray):
    """Maximal repeats of ``least`` or more bytes that occur in strings of different owners.

    The strings are ``text[begins[i]:ends[i]]``; a string's begin differs from any byte. Returns each repeat's length, how many
    occurrences it has, and for all occurrences one after another the string's number and the place in it.
    """
    windows = np.maximum(ends - begins - least + 1, 0)
    string = np.repeat(np.arange(len(begins)), windows)
    offset = np.arange(len(string)) - np.repeat(np.cumsum(windows) - windows, windows)
    place = begins[string] + offset
    none = np.zeros(0, np.int64)
    if not len(place):
        return none, none, none, none

    # Suffixes with one beginning of `least` bytes lie together; the order of different beginnings doesn't matter.
    key = window_hashes(text, least)[place]
    order = np.argsort(key)
    key, owner = key[order], owners[string[order]]
    before = np.where(offset[order] > 0, text[place[order] - 1].astype(np.int16), -1)
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    least_before = np.minimum.reduceat(before, first)
    wanted = (np.minimum.reduceat(owner, first) < np.maximum.reduceat(owner, first)) & (
        (least_before < 0) | (least_before < np.maximum.reduceat(before, first))
    )
    sizes = np.diff(np.r_[first, len(key)])
    order = order[np.repeat(wanted, sizes)]
    if not len(order):
        return none, none, none, none
    group = np.repeat(np.arange(wanted.sum()), sizes[wanted])

    # Within a group, by what follows.
    after, left = place[order] + least, ends[string[order]] - place[order] - least
    width = -(-max(int(left.max()), 1) // 8) * 8
    columns = np.arange(width)
    rest = np.where(columns < left[:, None], text[np.minimum(after[:, None] + columns, len(text) - 1)], 0).astype(np.uint8)
    words = rest.view(">u8")
    by_rest = np.lexsort((*words.T[::-1], group))
    order, group, rest, left = order[by_rest], group[by_rest], rest[by_rest], left[by_rest]
    differs = np.concatenate([rest[1:] != rest[:-1], np.ones((len(rest) - 1, 1), bool)], 1).argmax(1)
    common = least + np.minimum(differs, np.minimum(left[1:], left[:-1]))
    start = np.arange(least)
    same = (text[place[order[1:], None] + start] == text[place[order[:-1], None] + start]).all(1)
    common = np.where((group[1:] == group[:-1]) & same, common, 0)

    length, low, high = _intervals([0, *common.tolist()]).T
    before = np.where(offset[order] > 0, text[place[order] - 1].astype(np.int16), -1)
    changes = np.r_[0, np.cumsum((before[1:] != before[:-1]) | (before[1:] < 0))]
    maximal = changes[high] > changes[low]
    length, low, high = length[maximal], low[maximal], high[maximal]
    if not len(length):
        return none, none, none, none
    count = high - low + 1
    member = order[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - low, count)]
    owner, first = owners[string[member]], np.cumsum(count) - count
    shared = np.minimum.reduceat(owner, first) < np.maximum.reduceat(owner, first)
    member = member[np.repeat(shared, count)]
    return length[shared], count[shared], string[member], offset[member]

"""Adaptive range coding of token ids.

A block holds up to 2**20 ids below 2**16 and is coded on its own: the model starts
empty in every block, and a CRC-32 of the ids guards it. Three predictions are mixed for
each id:

* order 2: the id that last followed the two ids before it,
* order 1: the id that last followed the id before it,
* order 0: how often each id has occurred in the block so far.

How much of the probability each order gets depends on how often it was right lately in
contexts of the same confidence. Ids too rare for the order-0 table are escaped and stored
plainly. The block is cut into lanes coded side by side, so that every step of the coder is
one array operation over all lanes; the model learns from all lanes after each round of steps.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 1 << 20

_MAGIC = b"EFT1"
_HEADER = struct.Struct("<4sIIIII")  # magic, ids, lanes, coded words, plain ids, checksum
_ESCAPE = 1 << 16  # the order-0 symbol of an id stored plainly
_PAIR_SLOTS = 1 << 18
_MAX_LANES = 2048
_U64 = np.uint64
# Confidence in a context after a wrong and after a right prediction, by confidence before.
_TRUST = np.array([[0, 0, 1, 2], [1, 2, 3, 3]], np.uint8)


class _Model:
    """What encoder and decoder both know before each round."""

    def __init__(self) -> None:
        self.counts = np.zeros(_ESCAPE, np.int64)
        self.escapes = 1
        self.next1 = np.zeros(1 << 16, np.uint16)
        self.trust1 = np.zeros(1 << 16, np.uint8)
        self.next2 = np.zeros(_PAIR_SLOTS, np.uint16)
        self.trust2 = np.zeros(_PAIR_SLOTS, np.uint8)
        self.right = np.ones((16, 3), np.int64)  # by confidence: order 2, order 1, order 0
        self.prepare()

    def prepare(self) -> None:
        """Turn the counts into integer shares: 2**16 for order 0, 256 for the three orders."""
        seen = int(self.counts.sum())
        escape = min(1 << 15, max(64, (self.escapes << 16) // (seen + 1)))
        self.share = np.empty(_ESCAPE + 1, np.int32)
        self.share[:-1] = self.counts * ((1 << 16) - escape) // max(1, seen)
        self.share[-1] = (1 << 16) - int(self.share[:-1].sum())
        self.start = np.cumsum(self.share, dtype=np.int32) - self.share
        total = self.right.sum(axis=1)
        order2 = np.maximum(1, self.right[:, 0] * 254 // total).astype(np.int32)
        order1 = np.maximum(1, self.right[:, 1] * 254 // total).astype(np.int32)
        self.end2 = order2 << 16
        self.end1 = (order2 + order1) << 16
        self.scale = 256 - order2 - order1

    def predict(self, before1: np.ndarray, before2: np.ndarray):
        """Slot of the pair of ids before, confidence, and the ids that orders 2 and 1 expect."""
        slot = (before2.astype(np.int32) * 40503 + before1) & (_PAIR_SLOTS - 1)
        kind = (self.trust2[slot] << 2) | self.trust1[before1]
        return slot, kind, self.next2[slot], self.next1[before1]

    def interval(self, kind, hit2, hit1, symbol):
        """Start and size of what happened, out of 2**24."""
        end2, end1, scale = self.end2[kind], self.end1[kind], self.scale[kind]
        start = np.where(hit1, end2, end1 + self.start[symbol] * scale)
        size = np.where(hit1, end1 - end2, self.share[symbol] * scale)
        start[hit2] = 0
        np.copyto(size, end2, where=hit2)
        return start.astype(_U64), size.astype(_U64)

    def learn(self, ids, before1, slot, kind, hit2, hit1, escaped: int) -> None:
        """Take in one round: flat arrays in the order of its steps."""
        event = np.where(hit2, 0, 2 - hit1.astype(np.int8))
        self.right += np.bincount(kind * np.int8(3) + event, minlength=48).reshape(16, 3)
        self.escapes += escaped
        self.counts += np.bincount(ids, minlength=_ESCAPE)
        for following, trust, at in ((self.next2, self.trust2, slot), (self.next1, self.trust1, before1)):
            held, expected = trust[at], following[at]
            following[at] = np.where(held == 0, ids, expected)
            trust[at] = _TRUST[(expected == ids).view(np.uint8), held]
        self.prepare()


def _rounds(steps: int):
    """Step ranges between model updates: short at first, when the model learns most."""
    begin, length = 0, 2
    while begin < steps:
        yield begin, min(steps, begin + length)
        begin, length = begin + length, min(32, length * 2)


def _lanes(n: int) -> int:
    return max(1, min(_MAX_LANES, n // 128))


def encode_block(ids: np.ndarray) -> bytes:
    """Code one block of ids; ``decode_block`` gives them back."""
    ids = np.ascontiguousarray(ids, dtype="<u2")
    if len(ids) > BLOCK_IDS:
        raise ValueError(f"a block holds at most {BLOCK_IDS} ids, got {len(ids)}")
    lanes = _lanes(len(ids))
    steps = -(-len(ids) // lanes)
    table = np.zeros((steps + 2, lanes), np.uint16)
    padded = np.zeros(steps * lanes, np.uint16)
    padded[: len(ids)] = ids
    table[2:] = padded.reshape(lanes, steps).T
    model = _Model()
    low, width = np.zeros(lanes, _U64), np.full(lanes, 1 << 48, _U64)
    sent_lanes, sent_words, plain = [], [], []
    for begin, end in _rounds(steps):
        now, before1, before2 = table[begin + 2 : end + 2], table[begin + 1 : end + 1], table[begin:end]
        slot, kind, guess2, guess1 = model.predict(before1, before2)
        hit2 = now == guess2
        hit1 = (now == guess1) & ~hit2
        symbol = now.astype(np.int32)
        symbol[model.share[now] == 0] = _ESCAPE
        plain.append(now[(symbol == _ESCAPE) & ~(hit2 | hit1)])
        start, size = model.interval(kind, hit2, hit1, symbol)
        for step in range(end - begin):
            unit = width >> _U64(24)
            low += unit * start[step]
            width = unit * size[step]
            full = np.flatnonzero(width < _U64(1 << 32))
            while len(full):  # twice at most
                out = low[full]
                sent_lanes.append(full)
                sent_words.append(out >> _U64(32))
                low[full] = (out & _U64(0xFFFFFFFF)) << _U64(16)
                width[full] <<= _U64(16)
                full = full[width[full] < _U64(1 << 32)]
        model.learn(*(x.ravel() for x in (now, before1, slot, kind, hit2, hit1)), len(plain[-1]))
    # One more word per lane names a point inside its last interval.
    sent_lanes.append(np.arange(lanes))
    sent_words.append((low + _U64(0xFFFFFFFF)) >> _U64(32))
    lane = np.concatenate(sent_lanes).astype(np.uint16)
    words = np.concatenate(sent_words).astype(np.int64)[np.argsort(lane, kind="stable")]
    while (carry := words >> 16).any():
        words &= 0xFFFF
        words[:-1] += carry[1:]
    rest = np.concatenate(plain) if plain else np.zeros(0, np.uint16)
    head = _HEADER.pack(_MAGIC, len(ids), lanes, len(words), len(rest), zlib.crc32(ids.tobytes()))
    lengths = np.bincount(lane, minlength=lanes).astype("<u4")
    return b"".join((head, lengths.tobytes(), words.astype("<u2").tobytes(), rest.astype("<u2").tobytes()))


def decode_block(data: bytes) -> np.ndarray:
    """The ids of a block as unsigned 16-bit integers; ValueError if it is damaged."""
    if len(data) < _HEADER.size:
        raise ValueError("damaged block of token ids: too short")
    magic, n, lanes, n_words, n_plain, checksum = _HEADER.unpack_from(data)
    if magic != _MAGIC or lanes != _lanes(n) or len(data) != _HEADER.size + 4 * lanes + 2 * (n_words + n_plain):
        raise ValueError("damaged block of token ids: wrong header or length")
    lengths = np.frombuffer(data, "<u4", lanes, _HEADER.size).astype(np.int64)
    words = np.zeros(n_words + 4, _U64)
    words[:n_words] = np.frombuffer(data, "<u2", n_words, _HEADER.size + 4 * lanes)
    plain = np.frombuffer(data, "<u2", n_plain, _HEADER.size + 4 * lanes + 2 * n_words)
    if lengths.sum() != n_words:
        raise ValueError("damaged block of token ids: wrong lane lengths")
    stop = np.cumsum(lengths)
    at = stop - lengths

    def take(which):
        """Each lane's next word; zeros follow its last one."""
        where = at[which]
        at[which] = where + 1
        return np.where(where < stop[which], words[np.minimum(where, n_words)], _U64(0))

    every = np.arange(lanes)
    value = (take(every) << _U64(32)) | (take(every) << _U64(16)) | take(every)
    steps, used = -(-n // lanes), 0
    width = np.full(lanes, 1 << 48, _U64)
    table = np.zeros((steps + 2, lanes), np.uint16)
    model = _Model()
    for begin, end in _rounds(steps):
        symbol_at = np.repeat(np.arange(_ESCAPE + 1, dtype=np.int32), model.share)
        seen, used_before = [], used
        for step in range(begin, end):
            slot, kind, guess2, guess1 = model.predict(table[step + 1], table[step])
            end1 = model.end1[kind]
            unit = width >> _U64(24)
            # Both sides stay below 2**53, so the division of doubles is exact enough to floor.
            point = np.minimum((value.astype(np.float64) / unit.astype(np.float64)).astype(np.int32), (1 << 24) - 1)
            hit2 = point < model.end2[kind]
            hit1 = (point < end1) & ~hit2
            symbol = symbol_at[np.maximum(point - end1, 0) // model.scale[kind]]
            start, size = model.interval(kind, hit2, hit1, symbol)
            now = np.where(hit2, guess2, np.where(hit1, guess1, symbol.astype(np.uint16)))
            value -= unit * start
            width = unit * size
            full = np.flatnonzero(width < _U64(1 << 32))
            while len(full):
                value[full] = (value[full] << _U64(16)) | take(full)
                width[full] <<= _U64(16)
                full = full[width[full] < _U64(1 << 32)]
            escaped = np.flatnonzero((symbol == _ESCAPE) & ~(hit2 | hit1))
            if len(escaped):
                if used + len(escaped) > n_plain:
                    raise ValueError("damaged block of token ids: plain ids run out")
                now[escaped] = plain[used : used + len(escaped)]
                used += len(escaped)
            table[step + 2] = now
            seen.append((slot, kind, hit2, hit1))
        now, before1 = table[begin + 2 : end + 2].ravel(), table[begin + 1 : end + 1].ravel()
        model.learn(now, before1, *map(np.concatenate, zip(*seen, strict=True)), used - used_before)
    ids = np.ascontiguousarray(table[2:].T).reshape(-1)[:n].astype("<u2")
    if zlib.crc32(ids.tobytes()) != checksum:
        raise ValueError("damaged block of token ids: checksum differs")
    return ids

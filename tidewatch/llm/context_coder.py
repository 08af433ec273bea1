"""Adaptive context-mixing range coder for blocks of token ids.

A block is cut into lanes that are coded side by side with NumPy and share one
model, which starts empty.  For every id the model mixes three predictions:
the id that last followed the two ids before it (order 2), the one that last
followed the id before it (order 1), and the frequencies so far (order 0).
How often the first two were right, by how often they were right before,
sets their part of the range.

Every operation takes all lanes at once: picking out the ones that need it
would cost more than it saves.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

_SLOT_BITS, _ID_BITS, _CONTEXT_BITS, _TRUST_BITS, _WORD = 16, 20, 18, 3, 16
_TRUST, _LOW = 1 << _TRUST_BITS, 0xFFFFFFFF
LANES, LANE_LENGTH = 4096, 256
#: Trust after another right id, by the trust before; none once the id was wrong (the last entry).
_NEXT_TRUST = np.array([*range(1, _TRUST), _TRUST - 1, 0], np.int32)


class _Model:
    """Predictions of order 0 to 2, learned from the ids of all lanes step by step."""

    def __init__(self, size: int, lanes: int):
        self.size, self.steps = size, 0
        self.counts, self.recent = np.zeros(size, np.int64), [np.zeros(0, np.int64)]
        # by context: the id that followed it last, and in the lowest bits how often that was right
        self.after_one, self.after_two = np.zeros(size, np.int32), np.zeros(1 << _CONTEXT_BITS, np.int32)
        self.hits = np.ones((_TRUST * _TRUST, 3), np.int64)
        self.hits[:, 2] = 4
        self.last = np.zeros(lanes, np.int64)
        self.context = np.zeros(lanes, np.int64)

    def predict(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Order-2 and order-1 ids of the first ``n`` lanes, and per state of trust where the range is split between them and the rest."""
        if self.steps & (self.steps - 1) == 0 or self.steps % 32 == 0:
            self.counts += np.bincount(np.concatenate(self.recent), minlength=self.size)
            total, self.recent = np.cumsum(self.counts), []
            spread = (1 << _ID_BITS) - self.size
            self.bounds = np.concatenate(([0], total * spread // max(int(total[-1]), 1) + np.arange(1, self.size + 1)))
            self.bounds[-1] = 1 << _ID_BITS
            self.widths, self.owners = np.diff(self.bounds), None
        self.context, self.last = self.context[:n], self.last[:n]
        self.two, self.one = self.after_two.take(self.context), self.after_one.take(self.last)
        self.key = (self.two & (_TRUST - 1)) * _TRUST + (self.one & (_TRUST - 1))
        part = np.cumsum(self.hits, axis=1)
        edges = np.zeros((len(part), 4), np.int64)
        edges[:, 1:] = part * ((1 << _SLOT_BITS) - 3) // part[:, 2:] + np.array([1, 2, 3])
        return self.two >> _TRUST_BITS, self.one >> _TRUST_BITS, edges.ravel()

    def at(self, points: np.ndarray) -> np.ndarray:
        """Ids that own ``points`` of the range by frequency."""
        if self.owners is None:
            self.owners = np.repeat(np.arange(self.size, dtype=np.int32), self.widths)
        return self.owners.take(points)

    def learn(self, ids: np.ndarray, slots: np.ndarray) -> None:
        self.hits += 4 * np.bincount(self.key * 3 + slots, minlength=self.hits.size).reshape(-1, 3)
        entries = (ids << _TRUST_BITS).astype(np.int32)
        for table, at, old in ((self.after_two, self.context, self.two), (self.after_one, self.last, self.one)):
            # an old entry of the same id differs from the new one in its trust alone
            trust = old ^ entries
            table[at] = entries + _NEXT_TRUST.take(trust, mode="clip")
        self.recent.append(ids)
        self.context = ((self.last * 0x2F0B4C47 + ids * 0x5851F42D + 1) >> 7) & ((1 << _CONTEXT_BITS) - 1)
        self.last, self.steps = ids, self.steps + 1


def _lanes(n: int) -> tuple[int, int]:
    """Lanes and steps for ``n`` ids: every step but the last codes one id of every lane."""
    lanes = max(1, min(LANES, -(-n // LANE_LENGTH)))
    return lanes, -(-n // lanes)


def _filled(span: np.ndarray) -> np.ndarray:
    """All bits set for the lanes whose ``span`` is so small that their next word is settled, none for the others."""
    return (span - _LOW - 1) >> 63


def encode(ids: np.ndarray, size: int) -> bytes:
    """``ids`` (all below ``size``) as one block with its length and checksum."""
    lanes, steps = _lanes(len(ids))
    model = _Model(size, lanes)
    every_low, every_span = np.zeros(lanes, np.int64), np.full(lanes, 1 << 48, np.int64)
    # Row by row the next word of every lane; ``places`` has where each lane writes, again and again until its word is settled.
    words, places = np.zeros((2 * steps + 5) * lanes, np.uint32), np.arange(lanes)

    def settle(low: np.ndarray, span: np.ndarray, at: np.ndarray) -> None:
        full = _filled(span)
        words[at] = low >> 32  # may carry into the word before
        at += full & lanes
        shift = full & _WORD
        low &= ~full | _LOW
        low <<= shift
        span <<= shift

    for step in range(steps):
        now = ids[step * lanes:(step + 1) * lanes].astype(np.int64)
        n = len(now)
        low, span, at = every_low[:n], every_span[:n], places[:n]
        two, one, edges = model.predict(n)
        wrong = (now != two).view(np.int8)
        slots = wrong + (wrong & (now != one).view(np.int8))
        corner = 4 * model.key + slots
        start = edges.take(corner)
        span >>= _SLOT_BITS
        low += span * start
        span *= edges.take(corner + 1) - start
        settle(low, span, at)
        rest = slots == 2
        unit = span >> _ID_BITS
        low += unit * model.bounds.take(now) * rest
        np.copyto(span, unit * model.widths.take(now), where=rest)
        settle(low, span, at)
        settle(low, span, at)
        model.learn(now, slots)
    for _ in range(3):
        words[places] = every_low >> 32
        places += lanes
        every_low = (every_low & _LOW) << _WORD
    words = words.reshape(-1, lanes)
    for row in range(len(words) - 1, 0, -1):
        words[row - 1] += words[row] >> _WORD
    ends = places // lanes
    used = np.arange(len(words)) < ends[:, None]
    head = struct.pack("<III", len(ids), size, zlib.crc32(ids.astype("<u4").tobytes()))
    return head + ends.astype("<u4").tobytes() + words.astype("<u2").T[used].tobytes()


def decode(block: bytes) -> np.ndarray:
    """The ids of a block made by :func:`encode`; a damaged block raises ``ValueError``."""
    count, size, checksum = struct.unpack_from("<III", block)
    lanes, steps = _lanes(count)
    ends = np.frombuffer(block, "<u4", lanes, 12).astype(np.int64)
    words = np.frombuffer(block, "<u2", -1, 12 + 4 * lanes)
    if len(words) != ends.sum():
        raise ValueError("block is cut short")
    words = np.concatenate((words, np.zeros(4, np.uint16)))
    places = np.cumsum(ends) - ends
    every_value, every_span = np.zeros(lanes, np.int64), np.full(lanes, 1 << 48, np.int64)
    for i in range(3):
        every_value = (every_value << _WORD) | words[places + i]
    places += 3
    model, ids = _Model(size, lanes), np.zeros(count, np.int64)

    def target(value: np.ndarray, unit: np.ndarray, bits: int) -> np.ndarray:
        # below 2 ** 48, so that a quotient of floats is never rounded up to the next whole number
        return np.minimum((value / unit).astype(np.int64), (1 << bits) - 1)

    def settle(value: np.ndarray, span: np.ndarray, at: np.ndarray) -> None:
        full = _filled(span)
        shift = full & _WORD
        value <<= shift
        value |= words.take(at, mode="clip") & full
        span <<= shift
        at -= full

    for step in range(steps):
        n = min(lanes, count - step * lanes)
        value, span, at = every_value[:n], every_span[:n], places[:n]
        two, one, edges = model.predict(n)
        corner = 4 * model.key
        span >>= _SLOT_BITS
        aim = target(value, span, _SLOT_BITS)
        slots = (aim >= edges.take(corner + 1)).view(np.int8) + (aim >= edges.take(corner + 2)).view(np.int8)
        corner += slots
        start = edges.take(corner)
        value -= span * start
        span *= edges.take(corner + 1) - start
        settle(value, span, at)
        rest = slots == 2
        unit = span >> _ID_BITS
        found = model.at(target(value, unit, _ID_BITS))
        now = np.where(rest, found, np.where(slots == 0, two, one)).astype(np.int64)
        value -= unit * model.bounds.take(now) * rest
        np.copyto(span, unit * model.widths.take(now), where=rest)
        settle(value, span, at)
        settle(value, span, at)
        ids[step * lanes:step * lanes + n] = now
        model.learn(now, slots)
    if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError("block is damaged")
    return ids

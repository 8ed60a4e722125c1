"""An adaptive context-mixing range coder for token ids.

Ids are coded in blocks that each start from the same state and can be decoded
on their own.  For every id, the id last seen after the two ids before it
(order 2) and the one last seen after the id before it (order 1) are offered
first.  How much of the code range each offer gets is learned per block from
how often such offers came true, given how sure each was and whether they
agree.  What that leaves is divided by the ids' frequencies (order 0), which
all blocks of a segment share.

All blocks advance together, one id at a time, so each step is a few array
operations over the blocks.
"""

from __future__ import annotations

import numpy as np

TOTAL_BITS = 24
TOTAL = 1 << TOTAL_BITS
FLOOR_BITS = 6  # the least order-0 range of an id that occurs
_SLOTS1, _SLOTS2 = 1 << 9, 1 << 11
_LEAST, _MOST = 256, 56_000  # of 65,536: an offer's range when it never or always comes true
_DIGITS = (1 << 32) - 1


def starting_counts(symbols: np.ndarray, size: int) -> np.ndarray:
    """One byte per symbol: its frequency as a rounded logarithm, from which the order-0 ranges follow."""
    share = np.bincount(symbols, minlength=size) / max(len(symbols), 1)
    return np.clip(np.round(255 + 10 * np.log2(np.maximum(share, 1e-9))), 1, 255).astype(np.uint8)


class Mixer:
    """The predictions of all blocks for their next symbol, kept alike by encoder and decoder."""

    def __init__(self, blocks: int, start: np.ndarray):
        weight = np.cumsum(2.0 ** ((start.astype(float) - 255) / 10))
        floors = np.arange(len(start) + 1) << FLOOR_BITS
        self.cells = floors + np.append(0, weight / weight[-1] * (TOTAL - floors[-1])).astype(np.int64)
        self.cells[-1] = TOTAL
        rows = np.arange(blocks)
        self.base1, self.base2, self.base = rows * _SLOTS1, rows * _SLOTS2, rows * 32
        self.after1 = np.zeros(blocks * _SLOTS1, np.int32)
        self.after2 = np.zeros(blocks * _SLOTS2, np.int32)
        self.trust1 = np.full(blocks * 32, 8192, np.int64)
        self.trust2 = np.full(blocks * 32, 16384, np.int64)
        self.last, self.before = np.zeros(blocks, np.int64), np.zeros(blocks, np.int64)

    def symbols_at(self) -> np.ndarray:
        """For each step of the least range, the symbol whose order-0 range holds its start."""
        return np.searchsorted(self.cells, np.arange(0, TOTAL, 1 << FLOOR_BITS), side="right") - 1

    def offer(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(order-2 symbol, order-1 symbol, end of the first's range, end of the second's)."""
        context = self.last * 40503
        self.slot1 = (context >> 3 & _SLOTS1 - 1) + self.base1
        self.slot2 = (context + self.before * 60493 >> 3 & _SLOTS2 - 1) + self.base2
        self.entry1, self.entry2 = self.after1.take(self.slot1), self.after2.take(self.slot2)
        self.one, self.two = self.entry1 >> 2, self.entry2 >> 2
        self.sure1, self.sure2 = self.entry1 & 3, self.entry2 & 3
        self.state = self.base + (self.sure2 * 4 + self.sure1 + 16 * (self.one == self.two))
        self.given2, self.given1 = self.trust2.take(self.state), self.trust1.take(self.state)
        end2 = self.given2 << TOTAL_BITS - 16
        return self.two, self.one, end2, end2 + (self.given1 * (TOTAL - end2) >> 16)

    def learn(self, symbol: np.ndarray, hit2: np.ndarray, hit1: np.ndarray) -> None:
        """Take in the coded symbols; ``hit1`` holds where order 1 was right and order 2 wasn't."""
        self.trust2[self.state] = self.given2 + (hit2 * (_MOST - _LEAST) + _LEAST - self.given2 >> 5)
        self.trust1[self.state] = self.given1 + ((hit1 * (_MOST - _LEAST) + _LEAST - self.given1) * ~hit2 >> 5)
        new = (symbol << 2).astype(np.int32)
        self.after2[self.slot2] = np.where(hit2, self.entry2 + (self.sure2 < 3), np.where(self.sure2 > 1, self.entry2 - 2, new))
        self.after1[self.slot1] = np.where(self.one == symbol, self.entry1 + (self.sure1 < 3),
                                           np.where(self.sure1 > 1, self.entry1 - 2, new))
        self.before, self.last = self.last, symbol


def encode_blocks(symbols: np.ndarray, start: np.ndarray) -> list[bytes]:
    """Code each row of ``symbols`` (numbers below ``len(start)``) as a block of its own."""
    blocks, length = symbols.shape
    columns = np.ascontiguousarray(symbols.T)
    mixer, rows = Mixer(blocks, start), np.arange(blocks)
    lows, widths = mixer.cells[:-1], np.diff(mixer.cells)
    low, span = np.zeros(blocks, np.int64), np.full(blocks, 1 << 56, np.int64)
    digits, used = np.zeros((length + 4, blocks), np.int32), np.zeros(blocks, np.int64)
    for symbol in columns:
        two, one, end2, end1 = mixer.offer()
        hit2 = symbol == two
        hit1 = (symbol == one) & ~hit2
        rest, cell = TOTAL - end1, lows.take(symbol)
        first = end1 + (cell * rest >> TOTAL_BITS)
        last = end1 + ((cell + widths.take(symbol)) * rest >> TOTAL_BITS)
        offered = np.flatnonzero(hit2 | hit1)
        right = hit2[offered]
        first[offered] = np.where(right, 0, end2[offered])
        last[offered] = np.where(right, end2[offered], end1[offered])
        unit = span >> TOTAL_BITS
        low += first * unit
        span = (last - first) * unit
        out = np.flatnonzero(span <= _DIGITS)
        ready, at = low[out], used[out]
        digits[at, out] = ready >> 32
        used[out] = at + 1
        low[out] = (ready & _DIGITS) << 24
        span[out] <<= 24
        mixer.learn(symbol, hit2, hit1)
    for shift in (32, 8, -16):
        digits[used, rows] = (low >> shift if shift > 0 else low << -shift) & ((1 << 25) - 1 if shift == 32 else 0xFFFFFF)
        used += 1
    carry = np.zeros(blocks, np.int32)
    for place in range(int(used.max()) - 1, -1, -1):
        digits[place] += carry
        carry = digits[place] >> 24
    octets = np.ascontiguousarray((digits[:used.max()] & 0xFFFFFF).T).astype(">u4").view(np.uint8).reshape(blocks, -1, 4)[:, :, 1:]
    return [octets[b, :used[b]].tobytes() for b in range(blocks)]


def decode_blocks(blocks: list[bytes], length: int, start: np.ndarray) -> np.ndarray:
    """The rows that :func:`encode_blocks` coded, each of ``length`` symbols."""
    if not blocks:
        return np.zeros((0, length), np.int64)
    longest = max(map(len, blocks)) + 12
    longest += (1 - longest) % 3
    octets = np.zeros((len(blocks), longest), np.uint8)
    for row, data in enumerate(blocks):
        octets[row, :len(data)] = np.frombuffer(data, np.uint8)
    code = octets[:, :7] @ (1 << np.arange(48, -1, -8))
    parts = octets[:, 7:].reshape(len(blocks), -1, 3).astype(np.int32)
    triples = np.ascontiguousarray((parts[:, :, 0] << 16 | parts[:, :, 1] << 8 | parts[:, :, 2]).T)
    mixer = Mixer(len(blocks), start)
    cells, nexts, symbols_at = mixer.cells, mixer.cells[1:], mixer.symbols_at()
    read, span = np.zeros(len(blocks), np.int64), np.full(len(blocks), 1 << 56, np.int64)
    symbols = np.empty((length, len(blocks)), np.int64)
    for t in range(length):
        two, one, end2, end1 = mixer.offer()
        unit = span >> TOTAL_BITS
        hit2 = code < end2 * unit
        hit1 = ~hit2 & (code < end1 * unit)
        symbol = np.where(hit2, two, one).astype(np.int64)
        first, last = np.where(hit2, 0, end2), np.where(hit2, end2, end1)
        other = np.flatnonzero(~(hit2 | hit1))
        end = end1[other]
        rest = TOTAL - end
        aim = np.minimum(code[other] // unit[other], TOTAL - 1)
        # Both sides are exact as doubles and far enough from the next whole number, so this is a whole division.
        wanted = (((aim - end + 1 << TOTAL_BITS) - 1) / rest).astype(np.int64)
        found = symbols_at.take(wanted >> FLOOR_BITS)
        found += nexts.take(found) <= wanted  # a step holds at most one boundary
        symbol[other] = found
        first[other] = end + (cells.take(found) * rest >> TOTAL_BITS)
        last[other] = end + (nexts.take(found) * rest >> TOTAL_BITS)
        code -= first * unit
        span = (last - first) * unit
        more = np.flatnonzero(span <= _DIGITS)
        at = read[more]
        code[more] = code[more] << 24 | triples[at, more]
        read[more] = at + 1
        span[more] <<= 24
        mixer.learn(symbol, hit2, hit1)
        symbols[t] = symbol
    return symbols.T

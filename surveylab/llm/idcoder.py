"""Lossless coding of token ids: adaptive context mixing in front of a range coder.

A block of ids is coded on its own, from an empty model. Three orders predict
each id. Orders 2 and 1 remember which id last followed the last two ids and
the last id. Order 0 is a frequency table of the ids seen so far, in which rare
ids share an entry. The weights of the mixture are the hit rates that orders 2
and 1 have had within the block at the same confidence; order 0 takes the rest.
The mixed probabilities divide the range of a range coder with 32-bit words,
whose carries are settled at the end.

Blocks are independent, so many are coded side by side: each numpy operation
handles one id of every block. Only integers decide, so all machines agree.
"""

from __future__ import annotations

import zlib

import numpy as np

TOTAL = 24  # bits of the mixed probabilities
TABLE = 22  # bits of the order-0 frequencies
SLOTS = 11  # bits of the context tables' size
RATE = 16  # bits of the hit rates
SURE = 8  # levels of confidence
ROOM = (1 << TOTAL) * 15 // 16  # what orders 2 and 1 can take
FINENESS = 320  # ids up to this one stand alone in order 0; later entries grow in proportion to the id
LEAST = 4  # frequency of an id in order 0, so that every id keeps a share of the range
U64 = np.uint64
TOP, WORD, MASK = U64(1 << 32), U64(32), U64(0xFFFFFFFF)


class Entries:
    """Which ids share an entry of order 0. Vocabularies list frequent ids first, so later entries are wider."""

    def __init__(self, vocabulary: int):
        starts = [0]
        while starts[-1] < vocabulary:
            starts.append(min(vocabulary, starts[-1] + 1 + starts[-1] // FINENESS))
        self.start = np.array(starts, np.int64)
        self.size = np.diff(self.start)
        self.of = np.repeat(np.arange(len(self.size)), self.size)
        self.prior = self.size * (1 << 20) // (self.start[:-1] + 256)


class Mixer:
    """The model of ``lanes`` blocks that are coded side by side."""

    def __init__(self, lanes: int, entries: Entries):
        self.entries, self.n = entries, len(entries.size)
        lane = np.arange(lanes)
        self.slot = np.stack([lane, lane + lanes]) << SLOTS
        self.level = np.stack([lane, lane + lanes]) * SURE
        self.row = lane * self.n
        self.offset = lane << TABLE
        self.after = np.zeros(2 * lanes << SLOTS, np.int32)
        self.rates = np.tile(np.arange(SURE) * (1 << RATE) // (SURE + 2), 2 * lanes)
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.seen = np.zeros((lanes, self.n), np.int64)
        self.refresh(0, np.zeros((lanes, 0), np.int64))

    def refresh(self, total: int, more: np.ndarray) -> None:
        """Add ``more`` ids per block to order 0, which then knows ``total`` ids of each."""
        e = self.entries
        if more.size:
            keys = e.of[more] + self.row[:, None]
            self.seen += np.bincount(keys.ravel(), minlength=self.seen.size).reshape(self.seen.shape)
        prior = e.prior if not total else e.prior // 4
        weight = self.seen * (int(e.prior.sum()) * 2 // total + 1 if total else 0) + prior
        room = (1 << TABLE) - LEAST * int(e.size.sum())
        each = weight * room // (weight.sum(1, keepdims=True) * e.size) + LEAST
        self.each = each.ravel()
        ends = np.cumsum(each * e.size, 1)
        self.base = (ends - each * e.size).ravel()
        self.search = (self.base.reshape(ends.shape) + self.offset[:, None]).astype(U64).ravel()

    def predict(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For the first ``n`` blocks: the ids that orders 2 and 1 expect, and where their shares of the range end."""
        last = self.last[:n]
        at = np.empty((2, n), np.int64)
        np.bitwise_and((last * 40503 + self.before[:n] * 60493) >> 4, (1 << SLOTS) - 1, out=at[0])
        np.bitwise_and(last, (1 << SLOTS) - 1, out=at[1])
        at += self.slot[:, :n]
        self.at = at
        self.held = held = self.after.take(at)
        self.guess = guess = held >> 3
        self.sure = held & 7
        self.rated = self.level[:, :n] + self.sure
        self.rate = rate = self.rates.take(self.rated)
        first = (rate[0] * ROOM) >> RATE
        second = first + (((ROOM - first) * (rate[1] * (guess[0] != guess[1]))) >> RATE)
        return guess, first, second

    def learn(self, ids: np.ndarray) -> None:
        n = len(ids)
        hit = self.guess == ids
        self.rates[self.rated] = self.rate + (((hit * (1 << RATE)) - self.rate) >> 5)
        missed = np.where(self.sure > 1, self.held - 2, ids << 3)
        self.after[self.at] = np.where(hit, self.held + (self.sure < 7), missed)
        self.before[:n] = self.last[:n]
        self.last[:n] = ids


def _refreshes(length: int) -> dict[int, int]:
    """Positions at which order 0 takes in the ids since the one before."""
    at = [0, *(n for n in (128, 512, 1536, 4096, 16384, 65536) if n < length)]
    return dict(zip(at[1:], at))


def _by_length(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks from the longest to the shortest, and how many are longer than each position."""
    order = np.argsort(-lengths, kind="stable")
    return order, len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")


def encode_blocks(blocks: list[np.ndarray], entries: Entries) -> list[bytes]:
    """Code each block of ids on its own."""
    lengths = np.array([len(b) for b in blocks], np.int64)
    order, active = _by_length(lengths)
    lanes, steps = len(blocks), len(active)
    ids = np.zeros((steps, lanes), np.int32)
    for lane, k in enumerate(order):
        ids[: lengths[k], lane] = blocks[k]
    model = Mixer(lanes, entries)
    words = np.zeros((steps + 3, lanes), U64)  # row 0 stays 0: the first word never carries
    count = np.ones(lanes, np.int64)
    low, width = np.zeros(lanes, U64), np.full(lanes, (1 << 64) - 1, U64)
    refresh = _refreshes(steps)
    for t in range(steps):
        n = int(active[t])
        if t in refresh:
            model.refresh(t, ids[refresh[t] : t].T)
        x = ids[t, :n]
        (two, one), first, second = model.predict(n)
        hit_two = (x == two) & (first > 0)
        hit_one = (x == one) & (second > first)
        entry = entries.of.take(x)
        at = entry + model.row[:n]
        each = model.each.take(at)
        start = model.base.take(at) + (x - entries.start.take(entry)) * each
        rest = (1 << TOTAL) - second
        end = second + ((rest * (start + each)) >> TABLE)
        start = second + ((rest * start) >> TABLE)
        start = np.where(hit_two, 0, np.where(hit_one, first, start))
        end = np.where(hit_two, first, np.where(hit_one, second, end))
        unit = width[:n] >> U64(TOTAL)
        move = unit * start.view(U64)
        here = low[:n]
        here += move
        over = np.flatnonzero(here < move)
        if len(over):
            words[count[over] - 1, over] += U64(1)
        now = width[:n]
        np.multiply(unit, (end - start).view(U64), out=now)
        small = np.flatnonzero(now < TOP)
        if len(small):
            held = here[small]
            words[count[small], small] = held >> WORD
            count[small] += 1
            here[small] = held << WORD
            now[small] <<= WORD
        model.learn(x)
    for shift in (32, 0):  # what is left in the coder
        words[count, np.arange(lanes)] = (low >> U64(shift)) & MASK
        count += 1
    while (above := words >> WORD).any():
        words &= MASK
        words[:-1] += above[1:]
    packed = np.ascontiguousarray(words.T.astype("<u4"))
    out: list[bytes] = [b""] * lanes
    for lane, k in enumerate(order):
        out[k] = packed[lane, 1 : count[lane]].tobytes()
    return out


def decode_blocks(coded: list[bytes], lengths: list[int], entries: Entries) -> list[np.ndarray]:
    """The ids of each block; ``lengths`` says how many it has."""
    sizes = np.array(lengths, np.int64)
    order, active = _by_length(sizes)
    lanes, steps = len(coded), len(active)
    words = np.zeros((max((len(c) // 4 for c in coded), default=0) + 3, lanes), U64)
    for lane, k in enumerate(order):
        words[: len(coded[k]) // 4, lane] = np.frombuffer(coded[k], "<u4")
    ids = np.zeros((steps, lanes), np.int32)
    model = Mixer(lanes, entries)
    value, read = (words[0] << WORD) | words[1], np.full(lanes, 2, np.int64)
    width = np.full(lanes, (1 << 64) - 1, U64)
    refresh = _refreshes(steps)
    for t in range(steps):
        n = int(active[t])
        if t in refresh:
            model.refresh(t, ids[refresh[t] : t].T)
        (two, one), first, second = model.predict(n)
        now, here = width[:n], value[:n]
        unit = now >> U64(TOTAL)
        aim = np.minimum(here // unit, U64((1 << TOTAL) - 1)).view(np.int64)
        hit_two, hit_one = aim < first, aim < second
        start = np.where(hit_two, 0, first)
        end = np.where(hit_two, first, second)
        x = np.where(hit_two, two, one)
        miss = np.flatnonzero(~hit_one)
        if len(miss):
            after = second[miss]
            rest = (1 << TOTAL) - after
            wanted = (((aim[miss] - after + 1) << TABLE) - 1) // rest
            at = np.searchsorted(model.search, (wanted + model.offset[miss]).view(U64), side="right") - 1
            entry = at - model.row[miss]
            each, base = model.each.take(at), model.base.take(at)
            nth = np.minimum((wanted - base) // each, entries.size.take(entry) - 1)
            base += nth * each
            x[miss] = entries.start.take(entry) + nth
            start[miss] = after + ((rest * base) >> TABLE)
            end[miss] = after + ((rest * (base + each)) >> TABLE)
        here -= unit * start.view(U64)
        np.multiply(unit, (end - start).view(U64), out=now)
        small = np.flatnonzero(now < TOP)
        if len(small):
            here[small] = (here[small] << WORD) | words[read[small], small]
            read[small] += 1
            now[small] <<= WORD
        ids[t, :n] = x
        model.learn(ids[t, :n])
    rows = np.ascontiguousarray(ids.T)
    out: list[np.ndarray] = [rows[:0]] * lanes
    for lane, k in enumerate(order):
        out[k] = rows[lane, : sizes[k]]
    return out


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())

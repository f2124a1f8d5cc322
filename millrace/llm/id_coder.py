"""Compress token ids by context mixing and range coding.

Ids are cut into blocks that are coded independently: each starts again from the
same model and carries a checksum, so a damaged block leaves the others readable. Three
predictions are mixed for every id: what followed the last two ids before
(order 2), what followed the last one (order 1), and how frequent each id is in
the segment (order 0). The weights adapt to how often the first two have been
right. All blocks of a segment advance together, one id at a time, as numpy lanes.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 2048
MAGIC = b"MID3"
LIMIT = 1 << 16  # greatest id, exclusive; larger vocabularies are refused

WEIGHT = np.uint64(12)  # bits of a prediction's weight
SHARE = np.uint64(18)  # bits of an id's share in the segment
WORD = np.uint64(32)
SMALL = np.uint64(1 << 32)
SLOTS = 9  # bits of a hashed context
MOST = 64_000  # greatest sum of the learned weights, in 1/65536


class Model:
    """Guesses and weights for the next id of every lane, from that lane's ids alone."""

    def __init__(self, lanes: int):
        self.row, self.own = np.arange(lanes) << SLOTS, np.arange(lanes) << 4
        # What followed each context, with how often running it did (0 to 3) above the id.
        self.after1, self.after2 = (np.zeros(lanes << SLOTS, np.int32) for _ in range(2))
        # Weights of the guesses, by how often running each was right.
        trust2, trust1 = np.arange(16) >> 2, np.arange(16) & 3
        self.weight2 = np.tile(2000 + 12_000 * trust2, lanes)
        self.weight1 = np.tile(2000 + 2000 * trust1 * (3 - trust2), lanes)
        self.context = np.zeros(lanes, np.int64)

    def predict(self, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The order-2 and order-1 guesses, and the weight of each in 1/4096."""
        mixed = last * 40503
        self.slot1 = (mixed >> 5 & (1 << SLOTS) - 1) + self.row
        self.slot2 = (mixed + self.context >> 4 & (1 << SLOTS) - 1) + self.row
        self.context = mixed * 3
        found1, found2 = self.after1.take(self.slot1), self.after2.take(self.slot2)
        self.guess1, self.guess2 = found1 & 0xFFFF, found2 & 0xFFFF
        self.trust1, self.trust2 = found1 >> 16, found2 >> 16
        self.at = (self.trust2 << 2 | self.trust1) + self.own
        self.two, self.one = self.weight2.take(self.at), self.weight1.take(self.at)
        one = ((self.one >> 4) + 1) * (self.guess1 != self.guess2)
        return self.guess2, self.guess1, ((self.two >> 4) + 1).view(np.uint64), one.view(np.uint64)

    def learn(self, ids: np.ndarray) -> None:
        right2, right1 = ids == self.guess2, ids == self.guess1
        self.weight2[self.at] = self.two + (right2 * MOST - self.two >> 5)
        self.weight1[self.at] = self.one + ((right1 > right2) * MOST - self.one >> 5)
        self.after2[self.slot2] = np.minimum(self.trust2 + 1, 3) * right2 << 16 | ids
        self.after1[self.slot1] = np.minimum(self.trust1 + 1, 3) * right1 << 16 | ids


def _shares(ids: np.ndarray) -> np.ndarray:
    """Share of every id, in 1/2^18; at least one for each that occurs."""
    counts = np.bincount(ids)
    whole = 1 << int(SHARE)
    shares = np.where(counts, 1 + counts * (whole - np.count_nonzero(counts)) // len(ids), 0)
    shares[counts.argmax()] += whole - shares.sum()
    return shares


def _encode_lanes(ids: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code ``ids`` (steps x lanes) as 32-bit words (lanes x most words), with their number per lane."""
    steps, lanes = ids.shape
    model, last = Model(lanes), np.zeros(lanes, np.int64)
    share, floor = shares.astype(np.uint64), (np.cumsum(shares) - shares).astype(np.uint64)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    first = np.arange(lanes) * (steps + 2)
    words, end = np.zeros(lanes * (steps + 2), np.uint32), first.copy()
    for step in range(steps):
        guess2, guess1, two, one = model.predict(last)
        last = ids[step].astype(np.int64)
        unit = span >> WEIGHT
        hit2, hit1 = last == guess2, last == guess1
        wide2, wide1 = unit * two, unit * one
        inner = (span - wide2 - wide1) >> SHARE
        start = np.where(hit1, wide2, wide2 + wide1 + inner * floor.take(last))
        start[hit2] = 0
        span = np.where(hit2, wide2, np.where(hit1, wide1, inner * share.take(last)))
        added = low + start
        carry = end[added < low] - 1
        while len(carry):  # a carry runs back through full words
            words[carry] += np.uint32(1)
            carry = carry[words[carry] == 0] - 1
        low = added
        out = np.flatnonzero(span < SMALL)
        words[end[out]] = low[out] >> WORD
        end[out] += 1
        low[out] <<= WORD
        span[out] <<= WORD
        model.learn(last)
    for _ in range(2):
        words[end] = low >> WORD
        end += 1
        low <<= WORD
    return words.reshape(lanes, -1), end - first


def _decode_lanes(words: np.ndarray, starts: np.ndarray, shares: np.ndarray, steps: int) -> np.ndarray:
    """Inverse of ``_encode_lanes``; lane ``i`` has the words from ``starts[i]``."""
    lanes = len(starts)
    model, place = Model(lanes), starts + 2
    share, floor = shares.astype(np.uint64), (np.cumsum(shares) - shares).astype(np.uint64)
    id_at = np.repeat(np.arange(len(shares), dtype=np.uint16), shares)
    code = words[starts].astype(np.uint64) << WORD | words[starts + 1]
    span, ids = np.full(lanes, 2**64 - 1, np.uint64), np.zeros((steps, lanes), np.uint16)
    last = np.zeros(lanes, np.int64)
    for step in range(steps):
        guess2, guess1, two, one = model.predict(last)
        unit = span >> WEIGHT
        wide2, wide1 = unit * two, unit * one
        both = wide2 + wide1
        inner = (span - both) >> SHARE
        hit2, miss = code < wide2, code >= both
        spelled = id_at.take(((code - both) // inner).view(np.int64), mode="clip")
        last = np.where(miss, spelled, np.where(hit2, guess2, guess1)).astype(np.int64)
        code -= np.where(miss, both + inner * floor.take(spelled), wide2 * ~hit2)
        span = np.where(miss, inner * share.take(spelled), np.where(hit2, wide2, wide1))
        more = np.flatnonzero(span < SMALL)
        code[more] = code[more] << WORD | words.take(place[more], mode="clip")
        span[more] <<= WORD
        place[more] += 1
        ids[step] = last
        model.learn(last)
    return ids


def encode_ids(ids: np.ndarray) -> bytes:
    """One segment: MAGIC, the number of ids, the size of the packed shares, then per
    block its words and CRC-32, as 32-bit integers, then the shares and the words."""
    if not len(ids):
        return MAGIC + bytes(8)
    if ids.max() >= LIMIT:
        raise ValueError(f"ids must be below {LIMIT}")
    steps, lanes = min(BLOCK, len(ids)), -(-len(ids) // BLOCK)
    table = np.zeros((lanes, steps), np.uint16)
    table.ravel()[: len(ids)] = ids
    shares = _shares(table.ravel())
    packed = zlib.compress(shares.astype("<u4").tobytes())
    words, used = _encode_lanes(np.ascontiguousarray(table.T), shares)
    crcs = [zlib.crc32(row.astype("<u4")) for row in table]
    head = [np.array([len(ids), len(packed)]), np.stack([used, crcs], axis=1).ravel()]
    kept = words[np.arange(words.shape[1]) < used[:, None]]
    return MAGIC + np.concatenate(head).astype("<u4").tobytes() + packed + kept.astype("<u4").tobytes()


def decode_ids(segment: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a segment, and which of them are wrong because their block is damaged.
    Raises ValueError if what all blocks share is damaged."""
    if bytes(segment[:4]) != MAGIC:
        raise ValueError("not a segment of token ids")
    total, size = np.frombuffer(segment, "<u4", 2, 4).tolist()
    if not total:
        return np.zeros(0, np.uint16), np.zeros(0, bool)
    steps, lanes = min(BLOCK, total), -(-total // BLOCK)
    used, crcs = np.frombuffer(segment, "<u4", lanes * 2, 12).reshape(lanes, 2).astype(np.int64).T
    at = 12 + lanes * 8
    try:
        shares = np.frombuffer(zlib.decompress(segment[at : at + size]), "<u4").astype(np.int64)
    except zlib.error as error:
        raise ValueError("the segment's shares are damaged") from error
    # A copy, as numpy would align the whole array again whenever some words are taken.
    words = np.frombuffer(segment, "<u4", int(used.sum()), at + size).copy()
    ids = _decode_lanes(words, np.cumsum(used) - used, shares, steps)
    table = np.ascontiguousarray(ids.T)
    damaged = np.array([zlib.crc32(row.astype("<u4")) for row in table]) != crcs
    return table.ravel()[:total], np.repeat(damaged, steps)[:total]

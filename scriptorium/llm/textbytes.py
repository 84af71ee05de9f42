"""Words and word n-grams of whole text columns, as numpy arrays.

A text column arrives in a task as one byte buffer with row offsets.  Words
are runs of bytes from a fixed class, so finding, lower-casing and hashing them
needs no per-word Python.  Memory is bounded by the block size, not by the
column: a text longer than a block makes a block of its own.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once, and bytes hashed at once within them.  The arrays made
#: for a block take about 40 times its size, in every Python worker of an executor.
BLOCK_BYTES = 1 << 20
HASH_BYTES = 1 << 18

_WHITE = frozenset(b" \t\n\v\f\r")


def letters_and_digits() -> np.ndarray:
    """Byte class of words: 0-9, A-Z, a-z and every byte of non-ASCII text."""
    return np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def not_white() -> np.ndarray:
    """Byte class of words: everything but ASCII white space."""
    return np.array([b not in _WHITE for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit word (splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES):
    """Yield ``(first row, offsets, bytes)`` for runs of rows of about ``limit``
    bytes.  A null text counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        own = offsets[row : end + 1]
        yield row, own - own[0], data[own[0] : own[-1]]
        row = end


@dataclass
class Words:
    """Words of a block: byte range and hash of each; those of row ``r`` are
    ``first[r]`` to ``first[r + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def ngrams(self, n: int, gap: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the first word and hashes of all n-grams inside rows;
        with ``gap`` over 1, of every ``gap``-th word."""
        reach = (n - 1) * gap
        stop = np.repeat(self.first[1:], self.counts())
        at = np.flatnonzero(np.arange(len(self.starts)) + reach < stop)
        total = np.full(len(at), n * 0x9E3779B97F4A7C15 + gap & 0xFFFFFFFFFFFFFFFF, np.uint64)
        for k in range(n):
            total *= np.uint64(0xD6E8FEB86659FD93)
            total += self.hashes[at + k * gap]
        return at, mix(total)


class WordFinder:
    """Finds words of one byte class, compared without ASCII case unless
    ``fold`` is false."""

    def __init__(self, is_word: np.ndarray, fold: bool = True):
        self.is_word = is_word
        value = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        if fold:
            value[65:91] = value[97:123]
        self.value = value
        odd = 0x5851F42D4C957F2D
        self.power = self._powers(odd)
        self.inverse = self._powers(pow(odd, -1, 1 << 64))

    @staticmethod
    def _powers(base: int) -> np.ndarray:
        out = np.full(HASH_BYTES + 1, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    def find(self, offsets: np.ndarray, data: np.ndarray) -> Words:
        inside = self.is_word[data]
        cut = offsets[:-1][offsets[:-1] < len(data)]
        before = np.zeros(len(data), bool)
        before[1:] = inside[:-1]
        before[cut] = False
        starts = np.flatnonzero(inside & ~before)
        after = np.zeros(len(data), bool)
        after[:-1] = inside[1:]
        after[cut[cut > 0] - 1] = False
        ends = np.flatnonzero(inside & ~after) + 1
        return Words(starts, ends, np.searchsorted(starts, offsets), self.hash(data, starts, ends))

    def hash(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Polynomial hash of each word from running sums over the bytes, taken
        in pieces so that a text of any length needs little memory."""
        at_start, at_end, back = (np.empty(len(starts), np.uint64) for _ in range(3))
        carry, up, down = (np.array([x], np.uint64) for x in (0, 1, 1))
        for low in range(0, len(data), HASH_BYTES):
            values = self.value[data[low : low + HASH_BYTES]]
            values *= self.power[: len(values)]
            sums = np.empty(len(values) + 1, np.uint64)
            sums[0] = 0
            np.cumsum(values, out=sums[1:])
            sums *= up
            sums += carry
            a, b = np.searchsorted(starts, (low, low + len(values)))
            own = starts[a:b] - low
            at_start[a:b] = sums[own]
            back[a:b] = self.inverse[own] * down
            a, b = np.searchsorted(ends, (low + 1, low + len(values) + 1))
            at_end[a:b] = sums[ends[a:b] - low]
            carry, up, down = sums[-1:], up * self.power[-1:], down * self.inverse[-1:]
        return mix((at_end - at_start) * back + (ends - starts).astype(np.uint64))


class WordTable:
    """Numbers of 64-bit keys, in the order they were added: a hash table with
    linear probing that looks up whole arrays."""

    def __init__(self, most: int):
        self.mask = np.uint64((1 << (2 * most - 1).bit_length()) - 1)
        self.keys = np.zeros(int(self.mask) + 1, np.uint64)
        self.numbers = np.full(int(self.mask) + 1, -1, np.int32)
        self.count = 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for those not in the table."""
        slots = keys & self.mask
        out = np.where(self.keys[slots] == keys, self.numbers[slots], -1)
        open_ = np.flatnonzero((out < 0) & (self.numbers[slots] >= 0))
        while len(open_):
            slots[open_] = slots[open_] + np.uint64(1) & self.mask
            own = slots[open_]
            same = (self.keys[own] == keys[open_]) & (self.numbers[own] >= 0)
            out[open_[same]] = self.numbers[own[same]]
            open_ = open_[~same & (self.numbers[own] >= 0)]
        return out

    def add(self, keys: np.ndarray) -> None:
        """Add distinct keys that the table does not hold yet."""
        numbers = np.arange(self.count, self.count + len(keys), dtype=np.int32)
        self.count += len(keys)
        slots = keys & self.mask
        while len(keys):
            free = self.numbers[slots] < 0
            self.numbers[slots[free]] = numbers[free]
            self.keys[slots[free]] = keys[free]
            rest = self.numbers[slots] != numbers
            keys, numbers, slots = keys[rest], numbers[rest], slots[rest] + np.uint64(1) & self.mask

"""Exact counters for phrases of word ids, kept as counting quotient filters.

The ids of a phrase are packed into as few 64-bit numbers as hold them, and these go
through a permutation that can be undone. The first bits of the result, the quotient, are
then spread evenly over all phrases, however often some words occur. A filter keeps its
counters in order of the quotients and doesn't store these: one bit for each quotient says
whether it occurs, and one bit for each counter whether it is the last with its quotient.
The rest, the remainder, is stored in full, so nothing is lost and two phrases never share
a counter.

Filters that cover the same share of all quotients, a shard, can be merged, whatever their
number of counters.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

from lexitally.llm.shingles import STEP, mixed

HEADER = struct.Struct("<IBB")
# An odd number and the one that undoes a multiplication with it.
TIMES = 0xD6E8FEB86659FD93
BACK = pow(TIMES, -1, 1 << 64)


def number(n: int) -> np.uint64:
    return np.uint64(n)


def low_bits(n: int) -> np.uint64:
    return np.uint64((1 << n) - 1)


def scrambled(x: np.ndarray, bits: int, times: int = TIMES) -> np.ndarray:
    """A permutation of all numbers of so many bits; with ``BACK`` it is undone."""
    half = number((bits + 1) // 2)
    for _ in range(2):
        x = x ^ (x >> half)
        x = (x * number(times)) & low_bits(bits)
    return x ^ (x >> half)


def added_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys (columns) in order, and the sum of each one's counts."""
    order = np.argsort(keys[0])
    first = keys[0][order]
    new = np.append(True, first[1:] != first[:-1])[: len(first)]
    others = keys[1:, order]
    if ((others[:, 1:] != others[:, :-1]).any(axis=0) & ~new[1:]).any():
        # Different keys with equal first numbers may lie mixed.
        order = np.lexsort(keys[::-1])
        new[1:] = (keys[:, order[1:]] != keys[:, order[:-1]]).any(axis=0)
    return keys[:, order[new]], np.add.reduceat(counts[order], np.flatnonzero(new)) if len(order) else counts


@dataclass(frozen=True)
class PhraseKeys:
    """Keys of phrases of ``words`` ids with ``id_bits`` bits each.

    A key is a column of numbers. The first one is moved up to the highest bits, so that
    keys sort by their quotients.
    """

    words: int
    id_bits: int

    @property
    def ids_in(self) -> list[int]:
        """How many ids each number of a key holds."""
        most = 64 // self.id_bits
        return [min(most, self.words - k) for k in range(0, self.words, most)]

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Keys of phrases, given as columns of ids."""
        widths, keys, at = [n * self.id_bits for n in self.ids_in], [], 0
        for n in self.ids_in:
            key = ids[at]
            for k in range(at + 1, at + n):
                key = (key << number(self.id_bits)) | ids[k]
            keys.append(key)
            at += n
        for k in range(1, len(keys)):
            keys[k] = keys[k] ^ (mixed(keys[k - 1] + STEP) & low_bits(widths[k]))
        if len(keys) > 1:
            keys[0] = keys[0] ^ (mixed(keys[-1] ^ STEP) & low_bits(widths[0]))
        return np.stack([scrambled(keys[0], widths[0]) << number(64 - widths[0]), *keys[1:]])

    def ids(self, keys: np.ndarray) -> np.ndarray:
        """The phrases' ids again."""
        widths, parts = [n * self.id_bits for n in self.ids_in], list(keys)
        parts[0] = scrambled(parts[0] >> number(64 - widths[0]), widths[0], BACK)
        if len(parts) > 1:
            parts[0] = parts[0] ^ (mixed(parts[-1] ^ STEP) & low_bits(widths[0]))
        for k in range(len(parts) - 1, 0, -1):
            parts[k] = parts[k] ^ (mixed(parts[k - 1] + STEP) & low_bits(widths[k]))
        return np.stack(
            [
                (part >> number(self.id_bits * (n - 1 - k))) & low_bits(self.id_bits)
                for part, n in zip(parts, self.ids_in)
                for k in range(n)
            ]
        )

    def layout(self, shard_bits: int, size: int) -> tuple[int, int, list[int]]:
        """Bits of the quotients of ``size`` keys, bytes of their first remainders, and of the other numbers."""
        left = self.ids_in[0] * self.id_bits - shard_bits
        width = min(size.bit_length() - 1, left)
        return width, -(-(left - width) // 8), [-(-n * self.id_bits // 8) for n in self.ids_in[1:]]

    def pack(self, keys: np.ndarray, counts: np.ndarray, shard_bits: int) -> bytes:
        """A filter of keys, in order, that agree in their first ``shard_bits`` bits."""
        size = keys.shape[1]
        width, stored, others = self.layout(shard_bits, size)
        rest = keys[0] << number(shard_bits)
        quotient = (rest >> number(64 - width)).astype(np.int64) if width else np.zeros(size, dtype=np.int64)
        occupied = np.zeros(1 << width, dtype=bool)
        occupied[quotient] = True
        last = np.append(quotient[1:] != quotient[:-1], True)
        remainder = (rest << number(width)).astype(">u8").view(np.uint8).reshape(size, 8)[:, :stored]
        numbers = [key.astype("<u8").view(np.uint8).reshape(size, 8)[:, :n] for key, n in zip(keys[1:], others)]
        counts = counts.astype(np.min_scalar_type(int(counts.max())))
        parts = [np.packbits(occupied), np.packbits(last), remainder, *numbers, counts]
        return HEADER.pack(size, width, counts.itemsize) + b"".join(p.tobytes() for p in parts)

    def unpack(self, data: bytes, shard: int, shard_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """The keys and counts in a filter."""
        size, width, itemsize = HEADER.unpack_from(data)
        _, stored, others = self.layout(shard_bits, size)
        at = HEADER.size

        def take(n: int) -> np.ndarray:
            nonlocal at
            at += n
            return np.frombuffer(data, dtype=np.uint8, count=n, offset=at - n)

        def numbers(n: int, kind: str) -> np.ndarray:
            whole = np.zeros((size, 8), dtype=np.uint8)
            whole[:, :n] = take(size * n).reshape(size, n)
            return whole.view(kind).ravel().astype(np.uint64)

        occupied = np.flatnonzero(np.unpackbits(take(-(-(1 << width) // 8)), count=1 << width))
        last = np.unpackbits(take(-(-size // 8)), count=size).astype(np.int64)
        rest = numbers(stored, ">u8") >> number(width)
        if width:
            rest |= occupied[np.cumsum(last) - last].astype(np.uint64) << number(64 - width)
        first = rest >> number(shard_bits)
        if shard_bits:
            first |= number(shard) << number(64 - shard_bits)
        keys = np.stack([first, *[numbers(n, "<u8") for n in others]])
        return keys, take(itemsize * size).view(f"<u{itemsize}").astype(np.int64)

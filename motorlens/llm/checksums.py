"""CRC-32 checksums of parts of a byte stream, from running checksums that were stored while it was read once.

A checksum is linear over bits: that of a whole is the checksum of its front, shifted by the length of the rest, XOR that
of the rest. So two running checksums give the checksum of what lies between them.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate
from zlib import crc32

import numpy as np

#: The CRC-32 polynomial, lowest power in the highest bit.
POLYNOMIAL = 0xEDB88320


def running_checksums(pieces: Iterable[bytes]) -> np.ndarray:
    """The checksum of the stream up to the end of every piece."""
    return np.fromiter(accumulate(pieces, lambda crc, piece: crc32(piece, crc), initial=0), np.uint32)[1:]


def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][(crc >> 8) & 255] ^ table[2][(crc >> 16) & 255] ^ table[3][crc >> 24]


def _shift_tables(powers: int = 40) -> np.ndarray:
    """For each power of two, what that many more bytes make of a checksum, by each of its four bytes."""
    value = np.arange(256, dtype=np.uint32)
    values = np.stack([value << np.uint32(8 * i) for i in range(4)])
    table = values
    for _ in range(8):
        table = (table >> 1) ^ np.where(table & 1, np.uint32(POLYNOMIAL), np.uint32(0))
    tables = [table]
    while len(tables) < powers:
        tables.append(_apply(tables[-1], _apply(tables[-1], values)))
    return np.stack(tables)


SHIFTS = _shift_tables()


def shift(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What checksums become when ``length`` more bytes follow, those bytes' own part left out."""
    crc, power = crc.copy(), 0
    while (length >> power).any():
        at = np.flatnonzero((length >> power) & 1)
        crc[at] = _apply(SHIFTS[power], crc[at])
        power += 1
    return crc


def between(before: np.ndarray, after: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The checksums of the ``length`` bytes that lie between two points of the stream."""
    return after ^ shift(before, length)

"""Words of letters and digits, and the CRC-32 of their n-grams.

The hashes of all words of many texts are computed together, one byte position after
another. Those of longer runs follow from the hashes of their parts, so no run is
ever put together as a string.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np

# ASCII letters in lower case, digits and all bytes of other characters stay; the rest separates words.
_TABLE = bytes(c if c >= 0x80 or chr(c).isalnum() else 32 for c in range(256)).lower()
# Longer words are hashed one by one.
_SHORT = 64


def alphanumeric_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, A to Z in lower case."""
    return text.translate(_TABLE).split()


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


def _zero_bytes() -> tuple[np.ndarray, np.ndarray]:
    """What n zero bytes make of each byte of a CRC-32: for every n up to `_SHORT`, and
    for `_SHORT` times each power of two."""
    every = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(_SHORT):
        every.append(every[-1] >> np.uint32(8) ^ _BYTES[every[-1] & 255])
    powers = [every[-1]]
    while len(powers) < 32:
        powers.append(_moved(powers[-1], 0, powers[-1]))
    return np.array(every), np.array(powers)


def _moved(tables: np.ndarray, row: np.ndarray | int, crc: np.ndarray) -> np.ndarray:
    """The CRC after as many zero bytes as the table at `row` stands for."""
    flat, at = tables.reshape(-1), row * 1024
    return flat[at + (crc & 255)] ^ flat[at + 256 + (crc >> 8 & 255)] ^ flat[at + 512 + (crc >> 16 & 255)] ^ flat[at + 768 + (crc >> 24)]


_BYTES = _byte_table()
_EVERY, _POWERS = _zero_bytes()
# The CRC-32 of one space before n zero bytes.
_SPACE = np.array([_moved(_EVERY, n, np.array([zlib.crc32(b" ")], np.uint32))[0] for n in range(_SHORT + 1)])


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of each pair of strings put together, from the CRC-32 of both and the
    length of the second in bytes."""
    moved = _moved(_EVERY, length % _SHORT, first)
    rest, power = length // _SHORT, 0
    while rest.any():
        odd = np.flatnonzero(rest & 1)
        moved[odd] = _moved(_POWERS, power, moved[odd])
        rest, power = rest >> 1, power + 1
    return moved ^ second


class HashedWords:
    """The words of many texts: `counts` of each text, and for all words one after
    another their CRC-32 (`crcs`) and `lengths` in bytes."""

    def __init__(self, texts: list[bytes]):
        joined = b" %b " % b" ".join(texts).translate(_TABLE)
        data = np.frombuffer(joined, np.uint8)
        edges = np.flatnonzero(np.diff(data != 32)) + 1
        starts, self.lengths = edges[::2], edges[1::2] - edges[::2]
        places = np.cumsum([1] + [len(t) + 1 for t in texts])
        self.counts = np.diff(np.searchsorted(starts, places))
        crcs, left = np.full(len(starts), 0xFFFFFFFF, np.uint32), np.flatnonzero(self.lengths <= _SHORT)
        for i in range(_SHORT):
            left = left[self.lengths[left] > i]
            if not len(left):
                break
            crc = crcs[left]
            crcs[left] = _BYTES[(crc ^ data[starts[left] + i]) & 255] ^ crc >> np.uint32(8)
        self.crcs = ~crcs
        for i in np.flatnonzero(self.lengths > _SHORT).tolist():
            self.crcs[i] = zlib.crc32(memoryview(joined)[starts[i] : starts[i] + self.lengths[i]])

    def runs(self, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length from 1 to `longest`: the CRC-32 of the run of words, joined by
        one space, that starts at each word, and whether it ends in the same text."""
        left = np.repeat(np.cumsum(self.counts), self.counts) - np.arange(len(self.crcs))
        short = np.minimum(self.lengths, _SHORT)
        spaced = self.crcs ^ _SPACE[short]
        for i in np.flatnonzero(self.lengths > _SHORT):
            space = np.array([zlib.crc32(b" ")], np.uint32)
            spaced[i] = joined_crc(space, self.crcs[i : i + 1], self.lengths[i : i + 1])[0]
        runs = self.crcs
        for size in range(1, longest + 1):
            yield runs, left[: len(runs)] >= size
            runs = joined_crc(runs[:-1], spaced[size:], self.lengths[size:] + 1)

"""Fill-in-the-middle training texts: move a document's middle behind its end.

A text is cut into units, such as lines, at two places. The part between the cuts
goes to the end, so a model that reads from left to right learns to fill a gap.

The cuts are found with a wavelet matrix over classes of characters. It answers
how many characters of a class stand before a position (a rank query) without
reading the text again. The ranks of all classes that end a unit add up to the
number of boundaries before a position; bisection on this number locates a cut.
All classes are ASCII, so the matrix works on UTF-8 bytes and no cut splits a
character.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songcast.llm.common import map_batches, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)

_OTHER, _NEWLINE, _STOP, _SPACE = range(4)
# Classes that end a unit. A unit is a run of other characters with the one that ends it.
UNITS = {"line": [_NEWLINE], "sentence": [_NEWLINE, _STOP], "word": [_NEWLINE, _SPACE]}
_CLASSES = bytes(
    _NEWLINE if c == 10 else _STOP if c in b".!?" else _SPACE if c in b" \t\r\v\f" else _OTHER for c in range(256)
)
_LEVELS = 2  # bits of a class number
_BLOCK = 64  # bytes of packed bits between two stored counts


class WaveletMatrix:
    """Rank queries over a sequence of class numbers, one bit of the number at each level."""

    def __init__(self, classes: bytes):
        values = np.frombuffer(classes, np.uint8)
        self.size = len(values)
        self.levels: list[tuple[bytes, list[int], int]] = []
        for level in reversed(range(_LEVELS)):
            ones = (values >> level & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            starts = np.add.reduceat(np.bitwise_count(packed), np.arange(0, len(packed), _BLOCK), dtype=np.int64) if len(packed) else []
            self.levels.append((packed.tobytes(), [0, *np.cumsum(starts).tolist()], self.size - int(ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, kind: int, end: int) -> int:
        """How many of the first `end` entries are `kind`."""
        start = 0
        for level, (bits, counts, zeros) in zip(reversed(range(_LEVELS)), self.levels):
            before, upto = _ones(bits, counts, start), _ones(bits, counts, end)
            start, end = (zeros + before, zeros + upto) if kind >> level & 1 else (start - before, end - upto)
        return end - start


def _ones(bits: bytes, counts: list[int], end: int) -> int:
    block, byte = end // (8 * _BLOCK), end // 8
    tail = int.from_bytes(bits[block * _BLOCK : byte + 1], "little")
    return counts[block] + (tail & ((1 << end - 8 * _BLOCK * block) - 1)).bit_count()


class Units:
    """The units of a UTF-8 text, counted and located by ranks."""

    def __init__(self, text: bytes, unit: str = "line"):
        self.ends = UNITS[unit]
        self.matrix = WaveletMatrix(text.translate(_CLASSES))
        size = len(text)
        self.count = self._before(size)
        if size and self._before(size - 1) == self.count:  # the last unit has no end of its own
            self.count += 1

    def _before(self, position: int) -> int:
        return sum(self.matrix.rank(kind, position) for kind in self.ends)

    def cut(self, units: int) -> int:
        """The position in bytes after so many units."""
        low, high = 0, self.matrix.size
        while low < high:
            middle = (low + high) // 2
            if self._before(middle) < units:
                low = middle + 1
            else:
                high = middle
        return low


def draws(doc_id: int, seed: int) -> list[int]:
    """Four unsigned 32-bit numbers fixed by the document and the seed."""
    digest = sha256(f"{seed}:{doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def _characters(text: bytes) -> int:
    return len(text.decode("utf-8", "replace"))


def transform_text(text: bytes, doc_id: int | None, unit: str, seed: int, percent: int, spm_percent: int) -> tuple:
    """The number of units, form, lengths of prefix and middle in characters, and output."""
    units = Units(text, unit)
    first, second, moved, order = draws(doc_id, seed) if doc_id is not None else (0, 0, 100, 0)
    if not text or moved % 100 >= percent or doc_id is None or any(m.encode() in text for m in MARKS):
        return units.count, "plain", None, None, text
    low, high = sorted(units.cut(d % (units.count + 1)) for d in (first, second))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    p, s, m = (mark.encode() for mark in MARKS)
    if order % 100 < spm_percent:
        form, output = "spm", b"".join([s, suffix, p, prefix, m, middle])
    else:
        form, output = "psm", b"".join([p, prefix, s, suffix, m, middle])
    return units.count, form, _characters(prefix), _characters(middle), output


def transform(
    docs: DataFrame, unit: str = "line", seed: int = 7, percent: int = 100, spm_percent: int = 50
) -> DataFrame:
    """Every document's training text in `output`.

    `percent` of the documents are rearranged, of these `spm_percent` with the suffix
    first (`form` spm), the others with the prefix first (psm). All other texts stay as
    they are (plain): empty ones, null (which counts as empty), those that hold one of
    the marks, and rows without a doc_id. `n` is the number of units; `prefix_chars`
    and `middle_chars` are null for plain texts. Repeated rows get equal results, and
    other columns are not used.
    """
    if unit not in UNITS:
        raise ValueError(f"unknown unit {unit!r}; expected one of {sorted(UNITS)}")

    def work(batch: pa.RecordBatch) -> dict:
        ids = batch.column("doc_id").to_pylist()
        rows = [transform_text(t, i, unit, seed, percent, spm_percent) for t, i in zip(text_bytes(batch), ids)]
        n, form, prefix, middle, output = zip(*rows) if rows else [()] * 5
        return {
            "doc_id": batch.column("doc_id"),
            "n": pa.array(n, pa.int64()),
            "form": pa.array(form, pa.string()),
            "prefix_chars": pa.array(prefix, pa.int64()),
            "middle_chars": pa.array(middle, pa.int64()),
            "output": pa.array(output, pa.binary()).cast(pa.string()),
        }

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return map_batches(rows, work, schema, 1000)


def restored(output: str = "output", form: str = "form") -> Column:
    """The original text of a row that `transform` returned."""

    def part(mark: str) -> Column:
        rest = F.substring_index(output, mark, -1)
        for other in MARKS:
            rest = F.substring_index(rest, other, 1)
        return rest

    return F.when(F.col(form) == "plain", F.col(output)).otherwise(F.concat(part(PREFIX), part(MIDDLE), part(SUFFIX)))

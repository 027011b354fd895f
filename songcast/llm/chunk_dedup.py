"""Remove passages that repeat across documents, by content-defined chunks.

A gear hash rolls over each text's bytes. Where its high bits fall under a
threshold after white space, a chunk ends, so cuts depend on nearby content alone
and an insertion shifts no cut beyond its surroundings. Scripts written without
spaces (Chinese, Japanese, Thai and others) are cut between characters, and so, at a
much lower rate, is all other text. Chunks are deduplicated by digest: the first
document to hold one keeps it.

Chunks are only about five words long, so that the ends of a repeated passage are
followed closely. Such short strings also recur by chance. A repeated chunk is
therefore removed only in a run of repeated chunks of at least `MIN_WORDS` words,
where `WORD_CHARS` characters of a script without spaces count as a word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songcast.llm.common import map_batches, text_bytes
from songcast.llm.repeats import repeated_units, without_repeats

MEAN_WORDS = 5
MIN_WORDS = 16
# Mean chunk length in characters in scripts written without spaces, and in other text that has none.
MEAN_CHARS = 12
MEAN_UNSPACED = 256
WORD_CHARS = 3

_GEAR = np.random.default_rng(2024).integers(0, 2**32, 256, dtype=np.uint32)


def _unspaced_scripts() -> np.ndarray:
    """Whether a character whose UTF-8 form starts with two given bytes is of a script without spaces."""
    found = np.zeros(2**16, bool)
    for first, last in (
        ("\u0e00", "\u109f"),  # Thai, Lao, Tibetan, Burmese
        ("\u1780", "\u17ff"),  # Khmer
        ("\u3000", "\u9fff"),  # Chinese and Japanese
        ("\uf900", "\ufaff"),
        ("\U00020000", "\U0003ffff"),
    ):
        start, stop = (int.from_bytes(c.encode()[:2], "big") for c in (first, last))
        found[start : stop + 1] = True
    return found


_UNSPACED = _unspaced_scripts()


def unspaced_chars(text: bytes) -> np.ndarray:
    """For each byte, whether a character of a script without spaces starts there."""
    data = np.frombuffer(text, np.uint8)
    found = np.zeros(len(data), bool)
    if not text.isascii():
        found[:-1] = _UNSPACED[data[:-1].astype(np.uint16) << 8 | data[1:]]
    return found


def chunk_ends(text: bytes) -> np.ndarray:
    """Where each chunk of a UTF-8 text ends; the last one ends with the text."""
    data = np.frombuffer(text, np.uint8)
    rolled, width = _GEAR[data], 1
    while width < 16:  # the hash covers the last 16 bytes
        step = rolled.copy()
        step[width:] += rolled[:-width] << np.uint32(width)
        rolled, width = step, 2 * width
    starts_char = np.append((data[1:] & 0xC0) != 0x80, True)
    spaced = (data <= 0x20) & (rolled < 2**32 // MEAN_WORDS)
    between = np.append(unspaced_chars(text)[1:], False) & (rolled < 2**32 // MEAN_CHARS)
    ends = np.flatnonzero(spaced | between | starts_char & (rolled < 2**32 // MEAN_UNSPACED)) + 1
    return ends if len(ends) and ends[-1] == len(data) else np.append(ends, len(data))


def _chunks(text: bytes) -> list[bytes]:
    ends = chunk_ends(text).tolist()
    return [text[a:b] for a, b in zip([0, *ends], ends)]


def chunk_keys(docs: DataFrame) -> DataFrame:
    """`doc_id`, `unit` (chunk number from 0) and `key` (digest) of every chunk."""

    def work(batch: pa.RecordBatch) -> dict:
        digest = xxhash.xxh3_64_intdigest
        keys = [np.array([digest(c.strip()) for c in _chunks(t)], np.uint64).view(np.int64) for t in text_bytes(batch)]
        return {"doc_id": batch.column("doc_id"), "keys": pa.array(keys, pa.list_(pa.int64()))}

    rows = map_batches(docs.select(F.col("doc_id").cast("long"), "text"), work, "doc_id long, keys array<long>")
    return rows.select("doc_id", F.posexplode("keys").alias("unit", "key"))


def cut_chunks(text: bytes, repeated: list[int]) -> bytes:
    """`text` without its runs of repeated chunks of at least MIN_WORDS words."""
    ends = np.concatenate(([0], chunk_ends(text)))
    numbers, unspaced = np.array(repeated), unspaced_chars(text)
    kept, at = [], 0
    for run in np.split(numbers, np.flatnonzero(np.diff(numbers) > 1) + 1):
        start, stop = int(ends[run[0]]), int(ends[run[-1] + 1])
        if len(text[start:stop].split()) + np.count_nonzero(unspaced[start:stop]) // WORD_CHARS >= MIN_WORDS:
            kept.append(text[at:start])
            at = stop
    return b"".join([*kept, text[at:]])


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """`docs` without the passages that an earlier document (smaller doc_id)
    holds. All rows and other columns stay.

    A text may become empty; a null text stays null. Rows that repeat a doc_id
    count as one document. Rows without a doc_id are left as they are.
    """
    return without_repeats(docs, repeated_units(chunk_keys(docs)), cut_chunks)

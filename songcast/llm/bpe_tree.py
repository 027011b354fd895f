"""Byte-level BPE encoding and decoding as a tree reduction.

A text is halved until its parts are short, each part is encoded on its own,
and neighbours are joined on the way up. Only tokens near the seam can change
when two parts meet. A token sequence is settled beyond a place where a
non-space character is followed by white space, because no match of the split
pattern spans such a place and matches on either side do not depend on the other
side. The join therefore encodes the text between the nearest such places again,
widening its window until it holds one on each side, and keeps the rest.

Decoding concatenates the tokens' bytes up the same kind of tree.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songcast.llm.bpe import Encoder, load_encoder
from songcast.llm.common import map_batches

LEAF_CHARS = 256
WINDOW_CHARS = 24
# Ids take more room than text, so few rows are held at a time.
BATCH_ROWS = 1000

# The place before white space that follows a non-space character.
_SETTLED = re.compile(r"(?<=\S)(?=[ \t\n\r])")
_LAST_SETTLED = re.compile(r"(?s:.*)(?<=\S)(?=[ \t\n\r])")


def _last_settled(text: str, low: int, high: int) -> int:
    """The last settled place of text[low:high], or `low` if it has none."""
    width = WINDOW_CHARS
    while True:
        start = max(low, high - width)
        place = _LAST_SETTLED.match(text[start:high])
        if place:
            return start + place.end()
        if start == low:
            return low
        width *= 2


def _first_settled(text: str, low: int, high: int) -> int:
    """The first settled place of text[low:high], or `high` if it has none."""
    width = WINDOW_CHARS
    while True:
        stop = min(high, low + width)
        place = _SETTLED.search(text[low:stop])
        if place:
            return low + place.start()
        if stop == high:
            return high
        width *= 2


def _bytes_of_tokens(encoder: Encoder, ids: bytes, places: range, size: int) -> int:
    """How many bytes of `ids` the tokens at `places`, taken in turn, need to stand for `size` bytes of text."""
    taken = 0
    while size > 0:
        size -= len(encoder.tokens[int.from_bytes(ids[places[taken] : places[taken] + 4], "little")])
        taken += 1
    return 4 * taken


def join(encoder: Encoder, text: str, low: int, middle: int, high: int, left: bytes, right: bytes) -> bytes:
    """Ids of text[low:high] from those of text[low:middle] and text[middle:high]."""
    start, stop = _last_settled(text, low, middle), _first_settled(text, middle, high)
    before = len(text[start:middle].encode("utf-8"))
    after = len(text[middle:stop].encode("utf-8"))
    kept = len(left) - _bytes_of_tokens(encoder, left, range(len(left) - 4, -1, -4), before)
    skipped = _bytes_of_tokens(encoder, right, range(0, len(right), 4), after)
    return left[:kept] + encoder.encode(text[start:stop]) + right[skipped:]


def encode_text(encoder: Encoder, text: str, low: int = 0, high: int | None = None) -> bytes:
    """Ids of text[low:high] as little-endian unsigned 32-bit integers."""
    high = len(text) if high is None else high
    if high - low <= LEAF_CHARS:
        return encoder.encode(text[low:high])
    middle = (low + high) // 2
    return join(
        encoder, text, low, middle, high,
        encode_text(encoder, text, low, middle), encode_text(encoder, text, middle, high),
    )


def decode_ids(encoder: Encoder, ids: list[int]) -> bytes:
    if len(ids) <= LEAF_CHARS:
        return b"".join(map(encoder.tokens.__getitem__, ids))
    middle = len(ids) // 2
    return decode_ids(encoder, ids[:middle]) + decode_ids(encoder, ids[middle:])


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """`doc_id` and `ids` (array<int>) of every row's whole text.

    Null and empty texts have no ids. Repeated rows keep a row each, and other
    columns are not used.
    """

    def work(batch: pa.RecordBatch) -> dict:
        encoder = load_encoder(rank_file)
        streams = [encode_text(encoder, text.as_py() or "") for text in batch.column("text")]
        offsets = np.cumsum([0] + [len(s) // 4 for s in streams]).astype(np.int32)
        values = np.frombuffer(b"".join(streams), "<i4")
        return {"doc_id": batch.column("doc_id"), "ids": pa.ListArray.from_arrays(offsets, values)}

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return map_batches(rows, work, "doc_id long, ids array<int>", BATCH_ROWS)


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """`encoded` (`doc_id`, `ids`) with the bytes its ids stand for in `decoded`; null ids give no bytes."""

    def work(batch: pa.RecordBatch) -> dict:
        encoder = load_encoder(rank_file)
        lists = batch.column("ids").fill_null([])
        offsets, values = lists.offsets.to_numpy().tolist(), lists.values.to_numpy(zero_copy_only=False)
        decoded = [decode_ids(encoder, values[a:b].tolist()) for a, b in zip(offsets, offsets[1:])]
        return {"doc_id": batch.column("doc_id"), "ids": batch.column("ids"), "decoded": pa.array(decoded, pa.binary())}

    rows = encoded.select(F.col("doc_id").cast("long"), "ids")
    return map_batches(rows, work, "doc_id long, ids array<int>, decoded binary", BATCH_ROWS)

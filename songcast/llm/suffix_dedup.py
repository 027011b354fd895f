"""Remove every long string that an earlier document already holds, with suffix arrays.

Two texts that share a string of `SPAN` bytes share all of its substrings, among
them the one with the least hash among its `SEED`-byte substrings, the string's
seed. All strings of a text with one seed form a segment. The work has three steps.

1. Seeds are compared across the corpus. Segments whose seed occurs in no other
   text cannot repeat and are set aside, which leaves a small part of the corpus.
2. The remaining segments are sent to partitions by seed, so equal strings meet,
   and arrive there in order of doc_id. Each batch gets a suffix array of its
   strings. It is merged with the arrays of earlier batches to find strings that
   an earlier document holds, and joins them as a new level. Levels of equal size
   merge, so their number stays logarithmic.
3. The bytes that repeated strings cover are cut from each document.

Repetition is settled before each shuffle as far as possible: exact copies of a
text are set aside by digest, and of equal seeds or segments in one batch only the
first is sent on.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songcast.llm.common import map_batches, saved, text_bytes

SPAN = 50
SEED = 24
# Texts are hashed in groups of about this many bytes, which keeps the arrays in the processor's cache.
GROUP_BYTES = 100_000
# So many strings get one suffix array.
BATCH_STRINGS = 200_000

_FACTOR = 0x9E3779B97F4A7C15
_MASK = 2**64 - 1
_BYTE_HASHES = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)


def segments(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For a run of bytes: each segment's first string, its number of strings and its seed's hash."""
    count = len(data) - SPAN + 1
    if count < 1:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.uint64)
    hashes, width, factor, eight = _BYTE_HASHES[data], 1, _FACTOR, None
    while width < 16:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        width, factor = 2 * width, factor * factor & _MASK
        if width == 8:
            eight, step = hashes, factor
    hashes = hashes[: len(data) - SEED + 1] * np.uint64(step) + eight[16:]
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    # The least hash in each string, with its place in the low bits.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    width, reach = 1, SPAN - SEED + 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:count], least[reach - width :][:count])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return first, np.diff(first, append=count), hashes[place[first]]


def text_segments(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Segments of all texts, in no set order: number of the text, first string, number of strings, and the seed's hash."""
    found, group, held, done = [], [], 0, 0
    for i, text in enumerate(texts):
        group.append(text)
        held += len(text)
        if held < GROUP_BYTES and i + 1 < len(texts):
            continue
        starts = np.cumsum([0] + [len(t) for t in group])
        first, strings, keys = segments(np.frombuffer(b"".join(group), np.uint8))
        # A segment may run into the next text. Strings that cross do not count; those beyond them do.
        while len(first):
            owner = np.searchsorted(starts, first, side="right") - 1
            end = starts[owner + 1]
            own = np.minimum(strings, np.maximum(end - SPAN + 1 - first, 0))
            held_own = own > 0
            found.append((owner[held_own] + done, (first - starts[owner])[held_own], own[held_own], keys[held_own]))
            over = first + strings > end
            first, strings, keys = end[over], (first + strings - end)[over], keys[over]
        done += len(group)
        group, held = [], 0
    return tuple(np.concatenate(columns) for columns in zip(*found)) if found else (np.zeros(0, np.int64),) * 4


def _parts(keys: np.ndarray, parts: int) -> np.ndarray:
    return (keys * np.uint64(_FACTOR) >> np.uint64(33)).astype(np.int64) % parts


def _digests(texts: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(t) for t in texts], np.uint64).view(np.int64)


def _shared(keys: np.ndarray, texts: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each of the sorted keys also occurs in another text, or is known to."""
    bounds = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    low, high = np.minimum.reduceat(texts, bounds), np.maximum.reduceat(texts, bounds)
    return np.repeat((low < high) | (np.maximum.reduceat(known, bounds) > 0), np.diff(bounds, append=len(keys)))


def repeated_seeds(docs: DataFrame, parts: int) -> DataFrame:
    """`text` (digest) and `seeds`, the low 32 bits of its seeds that other texts hold too."""

    def packed(part: int, texts: np.ndarray, keys: np.ndarray, known: np.ndarray | None) -> tuple:
        lead = np.flatnonzero(np.append(True, texts[1:] != texts[:-1]))
        sizes = np.diff(lead, append=len(texts)).astype(np.int32)
        flags = None if known is None else np.packbits(known).tobytes()
        return part, texts[lead].tobytes(), sizes.tobytes(), keys.astype(np.uint32).tobytes(), flags

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            texts = text_bytes(batch)
            owner, _, _, keys = text_segments(texts)
            if not len(owner):
                continue
            digests = _digests(texts)[owner]
            order = np.argsort(keys, kind="stable")
            keys, digests = keys[order], digests[order]
            repeated = _shared(keys, digests, np.zeros(len(keys), np.uint8))
            lead = np.append(True, keys[1:] != keys[:-1])
            # What repeats within the batch is settled; one of each key asks other batches.
            rows = []
            where = _parts(keys, parts)
            for chosen, settled in ((lead, False), (repeated, True)):
                k, d, w, r = keys[chosen], digests[chosen], where[chosen], repeated[chosen]
                if settled:
                    w = (d ^ number) % parts
                order = np.lexsort((d, w))
                edges = np.searchsorted(w[order], np.arange(parts + 1))
                for part, (a, b) in enumerate(zip(edges, edges[1:])):
                    if a < b:
                        o = order[a:b]
                        rows.append(packed(part, d[o], k[o], None if settled else r[o]))
            yield as_batch(rows)

    def unpacked(row: dict) -> tuple[np.ndarray, np.ndarray]:
        texts, sizes = np.frombuffer(row["texts"], np.int64), np.frombuffer(row["sizes"], np.int32)
        return np.repeat(texts, sizes), np.frombuffer(row["seeds"], np.uint32)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The repeated seeds of one part, packed by text."""
        for rows in by_part(batches):
            asked, found = [], [(np.zeros(0, np.int64), np.zeros(0, np.uint32))]
            for row in rows:
                texts, keys = unpacked(row)
                if row["known"] is None:
                    found.append((texts, keys))
                else:
                    asked.append((texts, keys, np.unpackbits(np.frombuffer(row["known"], np.uint8), count=len(keys))))
            if asked:
                texts, keys, known = map(np.concatenate, zip(*asked))
                order = np.argsort(keys, kind="stable")
                new = order[_shared(keys[order], texts[order], known[order]) & (known[order] == 0)]
                found.append((texts[new], keys[new]))
            texts, keys = map(np.concatenate, zip(*found))
            if len(texts):
                where = texts % parts
                order = np.lexsort((texts, where))
                edges = np.searchsorted(where[order], np.arange(parts + 1))
                yield as_batch(
                    [packed(p, texts[order[a:b]], keys[order[a:b]], None) for p, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
                )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each text, with all of its repeated seeds."""
        for rows in by_part(batches):
            texts, keys = map(np.concatenate, zip(*map(unpacked, rows)))
            order = np.argsort(texts, kind="stable")
            own, sizes = np.unique(texts, return_counts=True)
            offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
            seeds = pa.ListArray.from_arrays(offsets, pa.array(keys[order].view(np.int32)))
            yield pa.RecordBatch.from_arrays([pa.array(own), seeds], ["text", "seeds"])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.repartition(parts, "part").sortWithinPartitions("part")

    names = ["part", "texts", "sizes", "seeds", "known"]
    schema = "part int, texts binary, sizes binary, seeds binary, known binary"
    asked = docs.select("text").mapInArrow(spread, schema)
    return dealt(dealt(asked).mapInArrow(compare, schema)).mapInArrow(gather, "text long, seeds array<int>")


def by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[dict]]:
    """The rows of each part in turn; rows come sorted by `part`."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return (own for _, own in groupby(rows, key=lambda row: row["part"]))


class Levels:
    """Suffix arrays of all strings seen so far, each with the first document that holds it."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    @staticmethod
    def _merged(one: tuple, other: tuple) -> tuple[np.ndarray, np.ndarray]:
        strings, docs = np.concatenate([one[0], other[0]]), np.concatenate([one[1], other[1]])
        order = np.argsort(strings, kind="stable")  # merges the two sorted runs; equal strings keep the older first
        strings, docs = strings[order], docs[order]
        lead = np.append(True, strings[1:] != strings[:-1])
        return strings[lead], docs[lead]

    def add(self, strings: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Take in strings in order of their documents. Returns which of them an earlier document holds."""
        order = np.argsort(strings, kind="stable")
        ranked = strings[order]
        lead = np.append(True, ranked[1:] != ranked[:-1])
        group = np.cumsum(lead) - 1
        own, first = ranked[lead], docs[order][lead]
        earliest = first.copy()
        for level, holders in self.levels:
            both = np.argsort(np.concatenate([level, own]), kind="stable")
            # In the merged order an own string directly follows its equal in the level.
            after = np.flatnonzero(both[1:] >= len(level)) + 1
            before = both[after - 1]
            mine, theirs = both[after] - len(level), np.minimum(before, len(level) - 1)
            equal = (before < len(level)) & (level[theirs] == own[mine])
            earliest[mine[equal]] = np.minimum(earliest[mine[equal]], holders[theirs[equal]])
        found = np.empty(len(strings), bool)
        found[order] = earliest[group] < docs[order]
        self.levels.append((own, first))
        while len(self.levels) > 1 and len(self.levels[-2][0]) <= 2 * len(self.levels[-1][0]):
            newer, older = self.levels.pop(), self.levels.pop()
            self.levels.append(self._merged(older, newer))
        return found


def _merged_ranges(docs: np.ndarray, low: np.ndarray, high: np.ndarray) -> pa.RecordBatch:
    """Ranges by document and start, joined where they touch."""
    new = np.append(True, (docs[1:] != docs[:-1]) | (low[1:] > high[:-1]))[: len(docs)]
    last = np.append(new[1:], True)[: len(docs)]
    return pa.RecordBatch.from_pydict({"doc_id": docs[new], "low": low[new], "high": high[last]})


def _strings(data: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """`counts` strings from each start on, and how far each lies from its start."""
    inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    rows = np.lib.stride_tricks.sliding_window_view(data, SPAN)[inside + np.repeat(starts, counts)]
    return np.ascontiguousarray(rows).view(f"S{SPAN}")[:, 0], inside


def repeated_ranges(texts: DataFrame, parts: int) -> DataFrame:
    """Ranges (`doc_id`, `low`, `high`) of bytes that lie in strings of an earlier document.

    `texts` has `doc_id`, the compressed `text` and the lists of its repeated `seeds`.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Segments by part; of equal ones in a batch only the first document's."""
        for batch in batches:
            batch = batch.sort_by("doc_id")
            bodies = [_unpacked(t) for t in batch.column("text").to_pylist()]
            ids = batch.column("doc_id").to_numpy()
            owner, first, strings, keys = text_segments(bodies)
            lists = [np.array(seeds, np.int64) for seeds in batch.column("seeds").to_pylist()]
            wanted = np.repeat(np.arange(len(ids)) << 32, [len(x) for x in lists]) | (np.concatenate(lists) & 0xFFFFFFFF)
            chosen = np.isin(owner << 32 | (keys & np.uint64(0xFFFFFFFF)).astype(np.int64), wanted)
            chosen = np.flatnonzero(chosen)
            chosen = chosen[np.lexsort((first[chosen], owner[chosen]))]
            owner, first, strings, keys = owner[chosen], first[chosen], strings[chosen], keys[chosen]
            stop = first + strings + SPAN - 1
            pieces = [bodies[i][a:b] for i, a, b in zip(owner.tolist(), first.tolist(), stop.tolist())]
            holders: dict[bytes, int] = {}
            earliest = np.array([holders.setdefault(p, i) for p, i in zip(pieces, ids[owner].tolist())], np.int64)
            known = earliest < ids[owner]
            settled = _merged_ranges(ids[owner[known]], first[known], stop[known])
            columns = [settled.column(n).to_numpy() for n in ("doc_id", "low", "high")]
            rows = [(int(batch.num_rows) % parts, *(c.tobytes() for c in columns), None)]
            where = np.where(known, parts, _parts(keys, parts))
            order = np.argsort(where, kind="stable")
            edges = np.searchsorted(where[order], np.arange(parts + 1))
            for part, (a, b) in enumerate(zip(edges, edges[1:])):
                if a < b:
                    o = order[a:b]
                    body = _packed(b"".join([pieces[i] for i in o.tolist()]))
                    rows.append((part, ids[owner[o]].tobytes(), first[o].tobytes(), stop[o].tobytes(), body))
            types = [pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in by_part(batches):
            held = []
            for row in rows:
                columns = [np.frombuffer(row[n], np.int64) for n in ("doc_ids", "lows", "highs")]
                if row["bytes"] is None:
                    yield _merged_ranges(*columns)
                else:
                    held.append((*columns, np.frombuffer(_unpacked(row["bytes"]), np.uint8)))
            if not held:
                continue
            docs, lows, highs, data = map(np.concatenate, zip(*held))
            del held
            at = np.cumsum(highs - lows) - (highs - lows)
            counts = highs - lows - SPAN + 1
            order = np.lexsort((lows, docs))
            index = Levels()
            for o in np.split(order, np.flatnonzero(np.diff(np.cumsum(counts[order]) // BATCH_STRINGS)) + 1):
                strings, inside = _strings(data, at[o], counts[o])
                ids, starts = np.repeat(docs[o], counts[o]), inside + np.repeat(lows[o], counts[o])
                found = index.add(strings, ids)
                yield _merged_ranges(ids[found], starts[found], starts[found] + SPAN)

    names = ["part", "doc_ids", "lows", "highs", "bytes"]
    blobs = texts.select("doc_id", "text", "seeds").mapInArrow(
        cut, "part int, doc_ids binary, lows binary, highs binary, bytes binary"
    )
    return (
        blobs.repartition(parts, "part")
        .sortWithinPartitions("part")
        .mapInArrow(search, "doc_id long, low long, high long")
    )


_COMPRESSOR, _DECOMPRESSOR = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


def _packed(data: bytes) -> bytes:
    return _COMPRESSOR.compress(data)


def _unpacked(data: bytes) -> bytes:
    return _DECOMPRESSOR.decompress(data)


def _without(text: bytes, ranges: list[tuple[int, int]]) -> tuple[bytes, int]:
    """What is left of the text, and how many separate runs went."""
    kept, at, runs = [], 0, 0
    end = -1
    for low, high in sorted(ranges):
        if low > end:
            kept.append(text[at:low])
            runs += 1
        end = max(end, high)
        at = end
    return b"".join([*kept, text[at:]]), runs


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document (`doc_id`, `text`) without the bytes that lie in a string of
    50 bytes which also starts in a document of smaller doc_id.

    Returns `doc_id`, `n_bytes`, `n_spans` (runs removed) and `kept` (the bytes
    left, which may break a character). Strings are judged on the input, not on
    what is left, and never cross documents. Null texts count as empty. Rows that
    repeat a doc_id count as one document and should hold one text.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compressed(batch: pa.RecordBatch) -> dict:
        texts = text_bytes(batch)
        return {
            "doc_id": batch.column("doc_id"),
            "digest": _digests(texts),
            "text": pa.array([_packed(t) for t in texts], pa.binary()),
        }

    packed = map_batches(docs, compressed, "doc_id long, digest long, text binary")
    digests = saved(packed.select("doc_id", "digest"))
    owners = saved(digests.groupBy("digest").agg(F.min("doc_id").alias("owner")))
    copies = digests.join(owners, "digest").where("doc_id > owner").select("doc_id").distinct()
    seeds = (
        repeated_seeds(docs, parts)
        .join(owners, F.col("text") == F.col("digest"))
        .select(F.col("owner").alias("doc_id"), "seeds")
    )
    texts = packed.select("doc_id", "text")
    ranges = (
        repeated_ranges(texts.join(seeds, "doc_id"), 3 * parts)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("low", "high")).alias("ranges"))
    )

    def cut(batch: pa.RecordBatch) -> dict:
        bodies = [_unpacked(t) for t in batch.column("text").to_pylist()]
        kept, runs = [], []
        for text, copy, found in zip(bodies, batch.column("copy").to_pylist(), batch.column("ranges").to_pylist()):
            spans = [(0, len(text))] if copy and len(text) >= SPAN else [(r["low"], r["high"]) for r in found or ()]
            left, count = _without(text, spans)
            kept.append(left)
            runs.append(count)
        return {
            "doc_id": batch.column("doc_id"),
            "n_bytes": pa.array(map(len, bodies), pa.int64()),
            "n_spans": pa.array(runs, pa.int64()),
            "kept": pa.array(kept, pa.binary()),
        }

    found = (
        texts.join(ranges, "doc_id", "left")
        .join(copies.withColumn("copy", F.lit(True)), "doc_id", "left")
        .select("doc_id", "text", "ranges", "copy")
    )
    return map_batches(found, cut, "doc_id long, n_bytes long, n_spans long, kept binary")

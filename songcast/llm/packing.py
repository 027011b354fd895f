"""Pack tokenised documents, in order, into training sequences.

Each document becomes its token ids and one end token. The stream of tokens is
cut into windows of at most `length` tokens, and a dynamic program chooses the
cuts. A window costs a fixed amount and its padding, and each cut costs a penalty:
none at the end of a document, little at the end of a sentence, more inside one. A
window is padded to `length`, unless it already fills a power of two.

The best way to reach a cut is the cheapest earlier cut in reach. Since padding
grows evenly as a window shrinks, a monotone queue keeps that minimum in
constant time per cut; windows of exactly a power of two are tried beside it.

Documents are packed where they are read, in runs of about `RUN_TOKENS`, so
nothing is shuffled and memory does not grow with the table. The last tokens of
a run may be cut anywhere, which lets powers of two take up the remainder.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songcast.llm.bpe import load_encoder

END_ID = 0
RUN_TOKENS = 1 << 18
SENTENCE_CUT = 1
INNER_CUT = 24
# The cost of each window, or many short ones of a power of two would take the place of full ones.
WINDOW_COST = 200

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


@lru_cache(maxsize=2)
def _ends_sentence(rank_file: str) -> np.ndarray:
    """For each id, whether its token closes a sentence or a line."""
    tokens = load_encoder(rank_file).tokens
    return np.array([t.endswith((b".", b"!", b"?", b"\n")) for t in tokens])


def _cuts(ids: np.ndarray, doc_ends: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a run may be cut, first 0 and last its end, and their penalties."""
    total = len(ids)
    natural = np.unique(np.concatenate(([0], np.flatnonzero(ends[ids]) + 1, doc_ends)))
    gaps = np.flatnonzero(np.diff(natural) > length // 4)
    inner = [np.arange(natural[g], natural[g + 1], length // 8) for g in gaps]
    tail = np.arange(max(0, total - length), total)
    cuts = np.unique(np.concatenate([natural, tail, *inner]))
    penalties = np.full(len(cuts), INNER_CUT)
    penalties[np.isin(cuts, natural, assume_unique=True)] = SENTENCE_CUT
    penalties[np.isin(cuts, doc_ends)] = 0
    return cuts, penalties


def best_windows(cuts: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """The chosen cuts, from 0 to the end, of least total cost."""
    exact: dict[int, list[int]] = {}
    size = 1
    while size <= length:
        at = np.searchsorted(cuts, cuts - size)
        for j in np.flatnonzero((cuts >= size) & (cuts[at] == cuts - size)).tolist():
            exact.setdefault(j, []).append(int(at[j]))
        size *= 2
    where, costs = cuts.tolist(), penalties.tolist()
    least, came = [0] * len(where), [0] * len(where)
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (cost + position, cut), both ascending
    for j in range(1, len(where)):
        at = where[j]
        while where[queue[0][1]] < at - length:
            queue.popleft()
        key, i = queue[0]
        cost = key + length - at
        for k in exact.get(j, ()):
            if least[k] < cost:
                cost, i = least[k], k
        least[j], came[j] = cost + WINDOW_COST + costs[j], i
        key = least[j] + at
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    chosen = [len(where) - 1]
    while chosen[-1]:
        chosen.append(came[chosen[-1]])
    return [where[c] for c in reversed(chosen)]


def pack_run(doc_ids: list, streams: list[bytes], first_sequence: int, ends: np.ndarray, length: int) -> dict:
    """Pieces of consecutive documents, given as bytes of 32-bit ids, with the end token."""
    sizes = np.array([len(s) // 4 for s in streams])
    doc_ends = np.cumsum(sizes)
    doc_starts = doc_ends - sizes
    data = b"".join(streams)
    cuts, penalties = _cuts(np.frombuffer(data, "<u4"), doc_ends, ends, length)
    windows = np.array(best_windows(cuts, penalties, length))
    starts = np.union1d(doc_starts, windows[:-1])
    stops = np.append(starts[1:], doc_ends[-1])
    doc = np.searchsorted(doc_starts, starts, side="right") - 1
    window = np.searchsorted(windows, starts, side="right") - 1
    return {
        "doc_id": pa.array([doc_ids[d] for d in doc.tolist()], pa.int64()),
        "start": starts - doc_starts[doc],
        "length": stops - starts,
        "ids": pa.array([data[4 * a : 4 * b] for a, b in zip(starts.tolist(), stops.tolist())], pa.binary()),
        "doc_tokens": sizes[doc],
        "sequence_id": first_sequence + window,
        "offset": starts - windows[window],
    }


def pack(docs: DataFrame, rank_file: str, length: int = 1024) -> DataFrame:
    """Pack every document of `docs` (`doc_id`, `text`) into sequences.

    Returns one row per piece: its document, its first token there (`start`),
    its `length`, its `ids` (little-endian unsigned 32-bit integers), the
    document's number of tokens, and the sequence and offset that hold it.
    Every token lies in exactly one piece. Null and empty texts give the end
    token alone. Documents keep the order in which they are read; repeated rows
    are packed as often as they occur. An empty table gives no pieces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ends = load_encoder(rank_file), _ends_sentence(rank_file)
        end = np.array([END_ID], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        doc_ids, streams, held = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal sequence
            pieces = pack_run(doc_ids, streams, sequence, ends, length)
            sequence = int(pieces["sequence_id"][-1]) + 1
            return pa.RecordBatch.from_pydict(pieces)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                doc_ids.append(doc_id)
                streams.append(encoder.encode(text.as_py() or "") + end)
                held += len(streams[-1]) // 4
                if held >= RUN_TOKENS:
                    yield packed()
                    doc_ids, streams, held = [], [], 0
        if streams:
            yield packed()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)

"""Exact top-k search by inner product with Fagin's threshold algorithm.

Vectors are held in blocks. For each dimension a block lists its vectors by that
component. A query reads the lists from the end that raises its score, all to the
same depth, and scores every vector it meets. No unmet vector can score more than
the components at the current depth would together. Once that bound is below the
kth best score so far, the rest of the block is left unread.

A stated set of queries meets every block. Within a task, the scores found in one
block raise the bar for the next, and only the best k of each query leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
QUERY_ROWS = 1024
FIRST_DEPTH = 64

Best = tuple[np.ndarray, np.ndarray]  # scores from the highest, and their ids


def _blocks(vectors: DataFrame, rows: int, prefix: str, lists: bool) -> DataFrame:
    """`vectors` (`vec_id`, `vector` of integers) in packed blocks of up to `rows`,
    with each dimension's list of row numbers by ascending component if wanted."""

    def pack(ids: list[int], vectors: list[list[int]]) -> pa.RecordBatch:
        values = np.zeros((len(ids), max(map(len, vectors))), np.int64)
        for row, vector in zip(values, vectors):
            row[: len(vector)] = vector
        order = np.argsort(values, axis=0, kind="stable").T.astype(np.int32).tobytes() if lists else b""
        columns = [np.array(ids, np.int64).tobytes(), values.tobytes(), order]
        return pa.RecordBatch.from_arrays([pa.array([c], pa.binary()) for c in columns], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, held = [], []
        for batch in batches:
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids.append(vec_id)
                held.append(vector)
                if len(ids) == rows:
                    yield pack(ids, held)
                    ids, held = [], []
        if ids:
            yield pack(ids, held)

    names = [f"{prefix}_ids", f"{prefix}_values", f"{prefix}_lists"]
    return vectors.select("vec_id", "vector").mapInArrow(run, ", ".join(f"{n} binary" for n in names))


def merge(one: Best, other: Best, k: int) -> Best:
    """The best k of both; ties go to the smaller id."""
    scores, ids = np.concatenate([one[0], other[0]]), np.concatenate([one[1], other[1]])
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def search_block(
    query: np.ndarray, query_id: int, ids: np.ndarray, values: np.ndarray, lists: np.ndarray, best: Best, k: int
) -> Best:
    """`best` with what the block adds to it. The query's own row takes no part."""
    used = np.flatnonzero(query)
    weights = query[used]
    backwards = weights > 0  # the lists ascend, so positive weights read from their end
    met = ids == query_id
    depth, top = 0, FIRST_DEPTH
    while depth < len(ids):
        top = min(top, len(ids)) if len(used) else len(ids)
        heads = [lists[d, len(ids) - top : len(ids) - depth] if b else lists[d, depth:top] for d, b in zip(used, backwards)]
        fresh = np.zeros(len(ids), bool)
        fresh[np.concatenate(heads) if heads else slice(None)] = True
        fresh &= ~met
        met |= fresh
        rows = np.flatnonzero(fresh)
        best = merge(best, (values[rows] @ query, ids[rows]), k)
        if met.all():
            break
        edge = lists[used, np.where(backwards, len(ids) - top, top - 1)]
        # An unmet vector may still tie with the kth, and win by its id.
        if len(best[0]) == k and best[0][-1] > int(values[edge, used] @ weights):
            break
        depth, top = top, 2 * top
    return best


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k vectors with the highest inner product for each query.

    Both tables hold `vec_id` and `vector` (array of integers); missing trailing
    components count as zero. A query is not compared with its own vec_id. Returns
    `query_id`, `rank` from 1, `vec_id` and `score`, ties to the smaller vec_id. A
    query with fewer than k other vectors gets them all, and none without any.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, Best] = {}
        nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = np.frombuffer(row["v_ids"], np.int64), np.frombuffer(row["q_ids"], np.int64)
                values = np.frombuffer(row["v_values"], np.int64).reshape(len(ids), -1)
                wanted = np.frombuffer(row["q_values"], np.int64).reshape(len(query_ids), -1)
                lists = np.frombuffer(row["v_lists"], np.int32).reshape(-1, len(ids))
                width = min(values.shape[1], wanted.shape[1])
                for query_id, query in zip(query_ids.tolist(), wanted[:, :width]):
                    best = found.get(query_id, nothing)
                    found[query_id] = search_block(query, query_id, ids, values[:, :width], lists, best, k)
        for query_id, (scores, ids) in found.items():
            yield pa.RecordBatch.from_pydict(
                {"query_id": np.full(len(ids), query_id), "vec_id": ids, "score": scores}
            )

    pairs = _blocks(vectors, BLOCK_ROWS, "v", lists=True).crossJoin(_blocks(queries, QUERY_ROWS, "q", lists=False))
    best = pairs.mapInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        best.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )

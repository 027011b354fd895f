"""Draw the documents most like a target distribution, by importance resampling.

All runs of one to three words fall into a fixed number of buckets. A bucket's gain
is the logarithm of its share of the target texts over its share of the documents,
in thousandths. A document's weight is the sum of its gains, looked up in one array.
Adding Gumbel noise, fixed by document and seed, to the weights and taking the
highest scores draws documents without replacement, in proportion to their weight.

The lowest score drawn is found by bisection: each step counts the saved scores above
some thresholds. Among documents tied at that score, a second bisection finds the
largest doc_id drawn. No sort of all documents is needed; only the drawn rows are
partitioned by range to number them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songcast.llm.common import map_batches, saved, text_bytes
from songcast.llm.words import HashedWords

BUCKETS = 10_000
LONGEST = 3
# Thresholds that one count job tries.
STEPS = 15


# Texts whose words are hashed together.
TOGETHER = 500


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket, added up in each task first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, TOGETHER):
                for runs, whole in HashedWords(text_bytes(batch.slice(start, TOGETHER))).runs(LONGEST):
                    counts += np.bincount(runs[whole] % BUCKETS, minlength=BUCKETS)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": seen.astype(np.int32), "n": counts[seen]})

    rows = texts.select("text").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    table, counts = rows.toArrow(), np.zeros(BUCKETS, np.int64)  # at most BUCKETS rows
    counts[table.column("bucket").to_numpy()] = table.column("n").to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's smoothed log ratio of target to source, in thousandths, rounded down."""
    all_source, all_target = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
            for s, t in zip(source.tolist(), target.tolist())
        ]
    )


def gumbel(doc_id: int, seed: int) -> int:
    """Noise in thousandths, fixed by the document and the seed."""
    h = int.from_bytes(sha256(f"{seed}:{doc_id}".encode()).digest()[:4], "big")
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def weigh(docs: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """`doc_id`, `n_words`, `n_features`, `weight` and `score` of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)


    def work(batch: pa.RecordBatch) -> dict:
        words = HashedWords(text_bytes(batch))
        ends = np.append(0, np.cumsum(words.counts))
        weights, features = np.zeros(ends[-1] + 1, np.int64), np.zeros(ends[-1] + 1, np.int64)
        for runs, whole in words.runs(LONGEST):
            weights[1 : len(runs) + 1] += np.where(whole, shared.value[runs % BUCKETS], 0)
            features[1 : len(runs) + 1] += whole
        weight, n_features = (np.diff(np.cumsum(values)[ends]) for values in (weights, features))
        ids = batch.column("doc_id").to_pylist()
        score = [None if i is None else w + gumbel(i, seed) for i, w in zip(ids, weight.tolist())]
        return {
            "doc_id": batch.column("doc_id"),
            "n_words": np.diff(ends),
            "n_features": n_features,
            "weight": weight,
            "score": pa.array(score, pa.int64()),
        }

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return map_batches(rows, work, "doc_id long, n_words long, n_features long, weight long, score long", TOGETHER)


def least_reaching(rows: DataFrame, column: Column, wanted: int, low: int, high: int) -> int:
    """The smallest value in [low, high] that at least `wanted` rows do not exceed in
    `column`. At least `wanted` rows must not exceed `high`."""
    while low < high:
        steps = sorted({low + (high - low) * i // (STEPS + 1) for i in range(1, STEPS + 1)} | {low})
        counts = rows.agg(*[F.count_if(column <= s).alias(f"upto_{i}") for i, s in enumerate(steps)]).first()
        reaching = [s for s, n in zip(steps, counts) if n >= wanted]
        missing = [s for s, n in zip(steps, counts) if n < wanted]
        low, high = max(missing, default=low - 1) + 1, min(reaching, default=high)
    return high


def numbered(rows: DataFrame, order: list[Column]) -> DataFrame:
    """`rows` with `rank` from 1 in the given order, numbered within ranges of rows."""
    ranges = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order))
    place = F.monotonically_increasing_id()
    part, within = F.shiftright(place, 33), place.bitwiseAND(F.lit((1 << 33) - 1))
    placed = ranges.withColumns({"part": part, "within": within})
    before, total = [], 0
    for number, size in sorted(map(tuple, placed.groupBy("part").count().collect())):  # one row for each partition
        before.append((number, total))
        total += size
    starts = rows.sparkSession.createDataFrame(before, "part long, before long")
    ranked = placed.join(F.broadcast(starts), "part")
    return ranked.withColumn("rank", F.col("before") + F.col("within") + 1).drop("part", "within", "before")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Weight, score and rank of every document; only drawn ones have a rank.

    Of the documents with at least `least_words` words, `percent` per cent (rounded
    down) are drawn. `target` has a column `text`. Ties go to the smaller doc_id. Null
    texts count as empty. Rows without a doc_id have no score and are never drawn;
    rows that repeat one count each. Other columns are not used.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = saved(weigh(docs, gains, seed))
    able = scored.where((F.col("n_words") >= least_words) & F.col("score").isNotNull())
    n, low, high = able.agg(F.count("*"), F.min(-F.col("score")), F.max(-F.col("score"))).first()
    wanted = percent * n // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    cutoff = -least_reaching(able, -F.col("score"), wanted, low, high)
    tied = able.where(F.col("score") == cutoff)
    above, low, high = able.agg(
        F.count_if(F.col("score") > cutoff),
        F.min(F.when(F.col("score") == cutoff, F.col("doc_id"))),
        F.max(F.when(F.col("score") == cutoff, F.col("doc_id"))),
    ).first()
    last = least_reaching(tied, F.col("doc_id"), wanted - above, low, high)
    drawn = F.coalesce(
        (F.col("n_words") >= least_words)
        & ((F.col("score") > cutoff) | (F.col("score") == cutoff) & (F.col("doc_id") <= last)),
        F.lit(False),
    )
    order = [F.desc("score"), F.asc("doc_id"), F.asc("n_features"), F.asc("weight")]
    ranked = numbered(scored.where(drawn).select(columns), order)
    # Rows that repeat the last doc_id may be one too many.
    rank = F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank")
    return ranked.select(*columns, rank).union(scored.where(~drawn).select(*columns, F.lit(None).cast("long")))

"""Toxicity scores from compression distances.

Two zstandard dictionaries are trained on labelled documents. One holds ordinary
text. The other holds the same and, in front, what toxic documents say that
ordinary ones do not: the words that stand in significantly more toxic documents
than chance allows. A window of text that compresses to fewer bytes with the
second dictionary holds toxic language; all other text compresses alike.

A document's features are the largest gains of its windows and its length, since
among many windows some gain by chance. A logistic curve turns them into a score
from 0 to 1. It is calibrated on labelled documents that neither dictionary has
seen, so rare words that were learned by heart do not inflate it.

Copies and near copies count once in training, or the words of a text copied often
would look telling.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songcast.llm.common import map_batches, saved, text_bytes
from songcast.llm.perplexity import copy_key

# The classifier is fitted on the whole texts of at most so many labelled documents, toxic and ordinary.
SAMPLE_DOCS = {1: 3000, 0: 12_000}
# One labelled document in so many is set aside to calibrate the score.
ASIDE = 4

WINDOW_WORDS = 16
GAINS = 3
BASE_BYTES = 32768
# Windows that each ordinary document gives to its dictionary, from all over its text.
BASE_WINDOWS = 8
TELLING_BYTES = 4096
# A telling word's likelihood ratio statistic (G); chance exceeds 20 for fewer than one word in 100,000.
TELLING_LEAST = 20
# Short words count, so matches of four bytes are searched for thoroughly.
SETTINGS = {"min_match": 4, "strategy": zstandard.STRATEGY_LAZY2, "write_content_size": 0, "write_dict_id": 0}


def windows(text: bytes) -> list[bytes]:
    words = text.lower().split()
    return [b" %b " % b" ".join(words[i : i + WINDOW_WORDS]) for i in range(0, len(words), WINDOW_WORDS)]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    held = zstandard.ZstdCompressionDict(content or b" ", dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters.from_level(3, source_size=128, dict_size=len(content), **SETTINGS)
    held.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=held, compression_params=settings)


@dataclass
class Classifier:
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray = field(default_factory=lambda: np.zeros(GAINS + 2))

    def __getstate__(self) -> tuple:
        return self.ordinary, self.toxic, self.weights

    def __setstate__(self, state: tuple) -> None:
        self.ordinary, self.toxic, self.weights = state

    def features(self, text: bytes) -> list[float]:
        """The most bytes that single windows save with the toxic dictionary, largest first, and the length."""
        if not hasattr(self, "_compressors"):
            self._compressors = _compressor(self.ordinary), _compressor(self.toxic)
        ordinary, toxic = self._compressors
        parts = windows(text)
        found = [0] * GAINS + [len(ordinary.compress(w)) - len(toxic.compress(w)) for w in parts]
        return [*map(float, sorted(found, reverse=True)[:GAINS]), float(np.log1p(len(parts)))]

    def scores(self, texts: list[bytes]) -> np.ndarray:
        table = np.array([self.features(t) for t in texts], float).reshape(len(texts), GAINS + 1)
        return 1 / (1 + np.exp(-np.clip(table @ self.weights[1:] + self.weights[0], -30, 30)))


def _logistic(features: np.ndarray, labels: list[int]) -> np.ndarray:
    """Weights, the constant first, of a lightly regularised logistic regression by
    Newton's method. Both kinds of label weigh the same, however rare toxic text is."""
    x, y = np.column_stack([np.ones(len(labels)), features]), np.array(labels, float)
    toxic = y.mean() if len(y) else 0
    share = np.where(y == 1, 0.5 / toxic, 0.5 / (1 - toxic)) if 0 < toxic < 1 else np.ones(len(y))
    weights, decay = np.zeros(x.shape[1]), np.array([1e-3] + [1e-1] * features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + np.diag(decay)
        weights += np.linalg.solve(curve, x.T @ (share * (y - p)) - decay * weights)
    return weights


def labelled_sample(docs: DataFrame, labels: DataFrame, usable: Column) -> DataFrame:
    """`doc_id`, `text`, `toxic` and `aside` of a bounded, repeatable sample of the rows
    of `labels` (`doc_id`, `toxic`) where `usable` holds, each text and its near copies once."""
    known = labels.where(usable & F.col("toxic").isin(0, 1)).select(F.col("doc_id").cast("long"), "toxic")
    order = F.xxhash64("doc_id")
    zero, one = (known.where(F.col("toxic") == k).orderBy(order, "doc_id").limit(n) for k, n in sorted(SAMPLE_DOCS.items()))
    few = F.broadcast(zero.union(one))  # at most the sum of SAMPLE_DOCS

    def work(batch: pa.RecordBatch) -> dict:
        keys = [copy_key(text.lower().split()) for text in text_bytes(batch)]
        return {**{c: batch.column(c) for c in ("doc_id", "text", "toxic")}, "copy": pa.array(keys, pa.int64())}

    rows = map_batches(
        docs.select(F.col("doc_id").cast("long"), "text").join(few, "doc_id"),
        work, "doc_id long, text string, toxic int, copy long",
    )
    rows = saved(rows.withColumn("copy", F.coalesce("copy", F.xxhash64("text"))))
    first = rows.groupBy("copy").agg(F.min("doc_id").alias("doc_id"))
    aside = F.pmod(F.xxhash64(F.lit("aside"), "doc_id"), F.lit(ASIDE)) == 0
    return rows.join(first, ["copy", "doc_id"], "left_semi").select("doc_id", "text", "toxic", aside.alias("aside"))


def telling_words(rows: DataFrame) -> list[bytes]:
    """The words of toxic documents that are rarer in ordinary ones than chance
    allows, the most telling first, as many as the dictionary holds."""
    n = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(n) < 2:
        return []

    def work(batch: pa.RecordBatch) -> dict:
        words = [sorted(set(text.lower().split())) for text in text_bytes(batch)]
        return {"toxic": batch.column("toxic"), "words": pa.array(words, pa.list_(pa.binary()))}

    each = map_batches(rows.select("toxic", "text"), work, "toxic int, words array<binary>", 1000)
    counts = each.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("k"), F.count("*").alias("both")
    )
    share = n[1] / (n[0] + n[1])
    rest = F.col("both") - F.col("k")
    ratio = 2 * (
        F.col("k") * F.log(F.col("k") / (F.col("both") * share))
        + F.when(rest > 0, rest * F.log(rest / (F.col("both") * (1 - share)))).otherwise(0)
    )
    found = counts.where(F.col("k") > F.col("both") * share).withColumn("ratio", ratio).where(F.col("ratio") >= TELLING_LEAST)
    best = found.orderBy(F.desc("ratio"), "word").limit(TELLING_BYTES // 2).collect()
    return [bytes(r["word"]) for r in best]


def ordinary_dictionary(rows: DataFrame) -> bytes:
    """What zstandard selects from windows of the ordinary documents; all of them if they fit."""

    def work(batch: pa.RecordBatch) -> dict:
        picked = []
        for text in text_bytes(batch):
            own = windows(text)
            picked.append(own[:: max(1, len(own) // BASE_WINDOWS)][:BASE_WINDOWS])
        return {"doc_id": batch.column("doc_id"), "windows": pa.array(picked, pa.list_(pa.binary()))}

    table = map_batches(rows.where("toxic = 0").select("doc_id", "text"), work, "doc_id long, windows array<binary>", 1000)
    samples = [w for own in table.toArrow().sort_by("doc_id").column("windows").to_pylist() for w in own]
    if sum(map(len, samples)) <= BASE_BYTES:
        return b"".join(samples)
    return zstandard.train_dictionary(BASE_BYTES, samples, k=64, d=6).as_bytes()


def fit(rows: DataFrame) -> Classifier:
    """A classifier of the labelled texts in `rows` (see `labelled_sample`). With
    labels of one kind only, it gives every text about that label's share."""
    seen = rows.where("not aside")
    base = ordinary_dictionary(seen)
    own = b""
    for word in telling_words(seen):
        if len(own) + len(word) < TELLING_BYTES:
            own = b" %b%b" % (word, own or b" ")  # the most telling last, nearest to the window
    model = Classifier(base, base + own)
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> dict:
        found = [shared.value.features(text) for text in text_bytes(batch)]
        return {"doc_id": batch.column("doc_id"), "toxic": batch.column("toxic"), "features": pa.array(found, pa.list_(pa.float64()))}

    aside = rows.where("aside").select("doc_id", "toxic", "text")
    table = map_batches(aside, work, "doc_id long, toxic int, features array<double>").toArrow().sort_by("doc_id")
    features = np.array(table.column("features").to_pylist(), float).reshape(table.num_rows, GAINS + 1)
    model.weights = _logistic(features, table.column("toxic").to_pylist())
    return model


def score(docs: DataFrame, model: Classifier) -> DataFrame:
    """`doc_id` and `score` (0 to 1) of every row's whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column("doc_id"), "score": shared.value.scores(text_bytes(batch))}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), work, "doc_id long, score double")

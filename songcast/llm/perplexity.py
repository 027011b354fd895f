"""Quality rules for documents: text statistics and n-gram perplexity bands.

The language model is an interpolated, modified Kneser-Ney model of order four
over 32 symbols: the letters a to z without case, white space, digits, common
punctuation, other signs, and two classes for the bytes of other characters.
Its counts come from every document; copies and near copies count once, or texts copied
often would be too predictable. The symbols bound its size: no table has
more than 32^4 entries however large the corpus grows, so every task can hold it.

Each order is stored as a sorted array of n-gram hashes (here the n-gram's own
20-bit number, so nothing collides) beside its values.

A document is rejected when its log-perplexity lies outside the band of its
language. A band reaches `BAND_WIDTH` interquartile ranges beyond the quartiles of
all the language's different texts that pass the plain rules: copies and near copies
count once, or a text copied often enough would set the band alone. Short texts vary
more by chance, so below `STEADY_WORDS` words it widens with the square root of the length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songcast.llm.common import map_batches, saved, text_bytes

ORDER = 4
SYMBOLS = 32
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
BAND_WIDTH = 3.0
# The least interquartile range of log-perplexity, for languages with few different texts.
LEAST_SPREAD = 0.02
STEADY_WORDS = 200

_SPACE, _DIGIT, _POINT, _SIGN, _LEAD, _TRAIL = range(26, 32)


def _symbol_table() -> bytes:
    """The symbol of each byte."""

    def symbol(byte: int) -> int:
        char = chr(byte)
        if byte >= 0x80:
            return _LEAD if byte >= 0xC0 else _TRAIL
        if char.isalpha():
            return ord(char.lower()) - ord("a")
        if char.isdigit():
            return _DIGIT
        if char.isspace():
            return _SPACE
        return _POINT if char in ".,;:!?'\"-()" else _SIGN

    return bytes(map(symbol, range(256)))


_TABLE = _symbol_table()


def ngrams(text: bytes) -> np.ndarray:
    """The number of the n-gram that ends at each byte; white space stands before the text."""
    symbols = np.frombuffer(bytes([_SPACE] * (ORDER - 1)) + text.translate(_TABLE), np.uint8).astype(np.uint32)
    codes = symbols[: len(text)].copy()
    for i in range(1, ORDER):
        codes *= SYMBOLS
        codes += symbols[i : i + len(text)]
    return codes


def different_texts(docs: DataFrame) -> DataFrame:
    """`docs` without the copies and near copies of documents with a smaller doc_id."""

    def work(batch: pa.RecordBatch) -> dict:
        keys = [copy_key(text.split()) for text in text_bytes(batch)]
        return {"doc_id": batch.column("doc_id"), "copy_key": pa.array(keys, pa.int64())}

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    keyed = saved(map_batches(rows, work, "doc_id long, copy_key long"))
    first = keyed.groupBy("copy_key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = keyed.join(first, "copy_key").where("doc_id > first").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")


def count_ngrams(docs: DataFrame) -> DataFrame:
    """`ngram` and `n`, its count over all texts, added up in each task before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, waiting, held = np.zeros(SYMBOLS**ORDER, np.int64), [np.zeros(0, np.uint32)], 0
        for batch in batches:
            for text in text_bytes(batch):
                waiting.append(ngrams(text))
                held += len(text)
                if held > 4_000_000:
                    counts += np.bincount(np.concatenate(waiting), minlength=len(counts))
                    waiting, held = waiting[:1], 0
        counts += np.bincount(np.concatenate(waiting), minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"ngram": seen.astype(np.int32), "n": counts[seen]})

    return docs.select("text").mapInArrow(run, "ngram int, n long").groupBy("ngram").agg(F.sum("n").alias("n"))


@dataclass
class Model:
    """For each order from 1 up: sorted n-gram hashes, their discounted
    probabilities, and the weight that each context leaves to the order below."""

    hashes: list[np.ndarray]
    discounted: list[np.ndarray]
    contexts: list[np.ndarray]
    remainders: list[np.ndarray]

    @cached_property
    def log_probabilities(self) -> np.ndarray:
        """log P(last symbol | those before it) of every possible n-gram, looked up once in each process."""
        below = np.full(1, 1 / SYMBOLS)
        for order in range(ORDER):
            codes = np.arange(SYMBOLS ** (order + 1))
            found = _look_up(self.hashes[order], self.discounted[order], codes, 0.0)
            rest = _look_up(self.contexts[order], self.remainders[order], codes // SYMBOLS, 1.0)
            below = found + rest * below[codes % len(below)]
        return np.log(below).astype(np.float32)


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), missing)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


def _discounts(counts: np.ndarray) -> np.ndarray:
    """The modified Kneser-Ney discounts of counts 0, 1, 2 and 3 or more."""
    n = np.bincount(np.minimum(counts, 5), minlength=6)[:5].astype(float)
    if not n[1:].all():  # too few n-grams to estimate from
        return np.array([0, 0.5, 0.5, 0.5])
    share = n[1] / (n[1] + 2 * n[2])
    found = [k - (k + 1) * share * n[k + 1] / n[k] for k in (1, 2, 3)]
    return np.array([0, *np.clip(found, 0.05, (0.95, 1.95, 2.95))])


def fit(ngram: np.ndarray, count: np.ndarray) -> Model:
    """The model of the highest order's counts. Lower orders count the
    different symbols seen before an n-gram, as Kneser and Ney propose."""
    order = np.argsort(ngram)
    codes, counts = ngram[order].astype(np.int64), count[order].astype(np.int64)
    model = Model([], [], [], [])
    for size in range(ORDER, 0, -1):
        cut = _discounts(counts)[np.minimum(counts, 3)]
        context, first, inverse = np.unique(codes // SYMBOLS, return_index=True, return_inverse=True)
        totals = np.bincount(inverse, counts, len(context))
        model.hashes.insert(0, codes)
        model.discounted.insert(0, (counts - cut) / totals[inverse])
        model.contexts.insert(0, context)
        model.remainders.insert(0, np.bincount(inverse, cut, len(context)) / totals)
        codes, counts = np.unique(codes % SYMBOLS ** (size - 1), return_counts=True)
    return model


def word_windows(words: list[bytes], size: int) -> np.ndarray:
    """A hash of each window of `size` words (a power of two), the same in every process."""
    windows = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    factor, width = 0x9E3779B97F4A7C15, 1
    while width < size:
        windows = windows[:-width] * np.uint64(factor) + windows[width:]
        factor, width = factor * factor % 2**64, 2 * width
    return windows


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of eight words found twice or more."""
    if len(words) <= REPEAT_WINDOW:
        return 0
    windows = word_windows(words, REPEAT_WINDOW)
    ranked = np.sort(windows)
    twice = ranked[1:][ranked[1:] == ranked[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    change = np.zeros(len(words) + 1, np.int64)
    change[starts] += 1
    change[starts + REPEAT_WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(change)))


def copy_key(words: list[bytes]) -> int | None:
    """A number made of the smallest and the largest hash of the text's windows of four
    words. Copies share it, and so do most near copies; two texts that have a phrase in
    common do not. Texts too short to be kept have none."""
    if len(words) < MIN_WORDS:
        return None
    windows = word_windows(words, 4)
    return int((windows.min() * np.uint64(31) + windows.max()).view(np.int64))


def _statistics(text: bytes, log_p: np.ndarray) -> tuple:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode("utf-8", "replace")),
        sum(map(text.count, (b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">"))),
        len(lines) - len(set(lines)),
        repeated_words(words),
        -float(log_p[ngrams(text)].mean(dtype=np.float64)) if text else None,
        copy_key(words),
    )


_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "log_perplexity", "copy_key"]


def assess(docs: DataFrame) -> DataFrame:
    """Statistics and verdict for every row of `docs` (`doc_id`, `text`, `lang`).

    Words are runs of characters other than ASCII white space. `base_failed`
    marks texts of fewer than 20 words or with over 30 % of their words in
    repeated passages; `kept` is false for these and for texts outside their
    language's perplexity band. Null texts count as empty and fail. Rows whose
    language is null share a band of their own. Repeated rows get a row each.
    """
    counts = count_ngrams(different_texts(docs)).toArrow()  # at most 32^4 rows
    model = fit(counts.column("ngram").to_numpy(), counts.column("n").to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> dict:
        log_p = shared.value.log_probabilities
        rows = [_statistics(text, log_p) for text in text_bytes(batch)]
        found = {name: pa.array(values) for name, values in zip(_COLUMNS, zip(*rows))}
        found["log_perplexity"] = found["log_perplexity"].cast(pa.float64())
        return {"doc_id": batch.column("doc_id"), "lang": batch.column("lang"), **found}

    scored = map_batches(
        docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), "text"),
        work,
        "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, log_perplexity double, copy_key long",
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    scored = saved(scored.withColumn("base_failed", failed))
    quartiles = F.percentile_approx("log_perplexity", [0.25, 0.75], 10_000)
    bands = (
        scored.where("not base_failed")
        .groupBy(F.col("lang").alias("band_lang"), "copy_key")
        .agg(F.min_by("log_perplexity", F.coalesce("doc_id", F.lit(0))).alias("log_perplexity"))
        .groupBy("band_lang")
        .agg(quartiles.alias("q"))
        .select("band_lang", F.col("q")[0].alias("low"), F.col("q")[1].alias("high"))
        .withColumn("reach", BAND_WIDTH * F.greatest(F.col("high") - F.col("low"), F.lit(LEAST_SPREAD)))
    )
    reach = F.col("reach") * F.sqrt(F.greatest(F.lit(1.0), STEADY_WORDS / F.greatest("n_words", F.lit(1))))
    inside = F.col("log_perplexity").between(F.col("low") - reach, F.col("high") + reach)
    return scored.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left").select(
        "doc_id", *_COLUMNS[:-2], "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"),
        "lang", F.exp("log_perplexity").alias("perplexity"),
    )


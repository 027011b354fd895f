"""Language identification with a bidirectional recurrent network over bytes.

One gated recurrent layer reads a window's bytes forwards, another backwards. At
every position their states give a probability for each language, and a text's
probabilities are the mean over all its positions.

A window is a word between spaces; words of over `WINDOW_BYTES` bytes are cut into
several. Since windows do not depend on each other, a batch of documents runs
each distinct word through the network once, however often it occurs.

The network is trained in numpy by backpropagation through time, with Adam, on
windows of a bounded sample of documents for each language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from songcast.llm.common import map_batches

# The network is fitted on at most so many documents of each language, and so many
# words of each, taken at even distances from its whole text.
SAMPLE_DOCS = 400
SAMPLE_WORDS = 300

WINDOW_BYTES = 24
STATES = 8
STEPS = 200
BATCH = 256
RATE = 0.01


def windows(text: bytes) -> list[bytes]:
    """The text's words, cut where they are longer than a window."""
    words = text.split()
    if max(map(len, words), default=0) <= WINDOW_BYTES:
        return words
    return [w[i : i + WINDOW_BYTES] for w in words for i in range(0, len(w), WINDOW_BYTES)]


def _encoded(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Byte numbers by position and word, with a space on either side, and their lengths."""
    lengths = np.array([len(w) + 2 for w in words])
    width = int(lengths.max())
    data = b"".join(b" %b" % w.ljust(width - 1) for w in words)
    return np.frombuffer(data, np.uint8).reshape(len(words), width).T, lengths


def _step(seen: np.ndarray, state: np.ndarray, recur: np.ndarray) -> tuple[np.ndarray, ...]:
    """The next state of a gated unit, and its gates, candidate and recurrent part."""
    n = state.shape[1]
    own = state @ recur
    gates = np.tanh((seen[:, : 2 * n] + own[:, : 2 * n]) * np.float32(0.5))  # a sigmoid, by its tangent
    gates *= np.float32(0.5)
    gates += np.float32(0.5)
    keep, reset = gates[:, :n], gates[:, n:]
    new = np.tanh(seen[:, 2 * n :] + reset * own[:, 2 * n :])
    return new + keep * (state - new), keep, reset, new, own[:, 2 * n :]


def _forward(table: np.ndarray, recur: np.ndarray, codes: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each position, and what the backward pass needs. Padding leaves the state as it is."""
    state, states, kept = np.zeros((codes.shape[1], recur.shape[0]), np.float32), [], []
    for t in range(len(codes)):
        after, *parts = _step(table[codes[t]], state, recur)
        kept.append((state, *parts))
        state = np.where(mask[t], after, state)
        states.append(state)
    return np.array(states), kept


def _backward(recur: np.ndarray, codes: np.ndarray, mask: np.ndarray, kept: list, slopes: np.ndarray) -> tuple:
    """Gradients of the input table and the recurrent weights, given those of the states."""
    n = recur.shape[0]
    d_table, d_recur = np.zeros((256, 3 * n), np.float32), np.zeros_like(recur)
    carried = np.zeros_like(slopes[0])
    for t in reversed(range(len(codes))):
        before, keep, reset, new, own = kept[t]
        whole = carried + slopes[t]
        d_state = np.where(mask[t], whole, 0)
        d_new = d_state * (1 - keep) * (1 - new * new)
        d_keep = d_state * (before - new) * keep * (1 - keep)
        d_reset = d_new * own * reset * (1 - reset)
        d_own = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
        np.add.at(d_table, codes[t], np.concatenate([d_keep, d_reset, d_new], axis=1))
        d_recur += before.T @ d_own
        carried = d_own @ recur.T + d_state * keep + np.where(mask[t], 0, whole)
    return d_table, d_recur


@dataclass
class Network:
    """Input tables and recurrent weights of both directions, and the output layer."""

    languages: list[str]
    weights: list[np.ndarray]

    def positions(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple]:
        """Language probabilities at every position of each word, the mask of real positions, and the pass's states."""
        ahead, ahead_recur, back, back_recur, out, bias = self.weights
        codes, lengths = _encoded(words)
        mask = (np.arange(len(codes))[:, None] < lengths)[:, :, None]
        left, kept_left = _forward(ahead, ahead_recur, codes, mask)
        right, kept_right = _forward(back, back_recur, codes[::-1], mask[::-1])
        states = np.concatenate([left, right[::-1]], axis=2)
        logits = states @ out + bias
        odds = np.exp(logits - logits.max(axis=2, keepdims=True))
        return odds / odds.sum(axis=2, keepdims=True), mask, codes, (states, kept_left, kept_right)

    def pooled(self, words: list[bytes]) -> np.ndarray:
        """For each word, the sum of its positions' probabilities."""
        ahead, ahead_recur, back, back_recur, out, bias = self.weights
        sums = np.zeros((len(words), len(self.languages)), np.float32)
        lengths = np.array([len(w) for w in words])
        order = np.argsort(lengths, kind="stable")
        for alike in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            for i in range(0, len(alike), 2048):
                part = alike[i : i + 2048]
                codes, _ = _encoded([words[j] for j in part.tolist()])
                states = np.zeros((len(codes), len(part), 2 * STATES), np.float32)
                for table, recur, side, way in (
                    (ahead, ahead_recur, slice(STATES), range(len(codes))),
                    (back, back_recur, slice(STATES, None), reversed(range(len(codes)))),
                ):
                    state = states[0, :, side] * 0
                    for t in way:
                        state = _step(table[codes[t]], state, recur)[0]
                        states[t, :, side] = state
                odds = np.exp(states @ out + bias)
                sums[part] = (odds / odds.sum(axis=2, keepdims=True)).sum(axis=0)
        return sums


def fit(texts: list[bytes], languages: list[str], seed: int = 5) -> Network:
    """Train on texts of known language; each language has the same weight."""
    rng = np.random.default_rng(seed)
    known = sorted(set(languages))
    words: list[list[bytes]] = [[] for _ in known]
    for text, language in zip(texts, languages):
        words[known.index(language)].extend(windows(text))
    usable = [i for i, own in enumerate(words) if own]
    n = STATES
    shapes = [(256, 3 * n), (n, 3 * n), (256, 3 * n), (n, 3 * n), (2 * n, len(known)), (len(known),)]
    weights = [rng.normal(0, 0.3 if len(s) > 1 else 0, s).astype(np.float32) for s in shapes]
    network = Network(known, weights)
    if len(usable) < 2:
        return network
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        labels = rng.choice(usable, BATCH)
        batch = [words[k][rng.integers(len(words[k]))] for k in labels.tolist()]
        odds, mask, codes, (states, left, right) = network.positions(batch)
        odds[:, np.arange(BATCH), labels] -= 1
        slopes = odds * mask / mask.sum()
        d_states = slopes @ weights[4].T
        gradients = [
            *_backward(weights[1], codes, mask, left, d_states[:, :, :n]),
            *_backward(weights[3], codes[::-1], mask[::-1], right, d_states[::-1, :, n:]),
            np.einsum("tbs,tbk->sk", states, slopes),
            slopes.sum(axis=(0, 1)),
        ]
        rate = RATE * min(1, 2 * (1 - step / (STEPS + 1)))
        for w, g, m, v in zip(weights, gradients, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return network


def language_sample(docs: DataFrame, usable: Column) -> tuple[list[bytes], list[str]]:
    """Words from all over the text, and the language, of a bounded, repeatable sample
    of the rows where `usable` holds.

    A hash of the doc_id leaves a few times as many rows of each language as wanted
    before any text is read or row ranked, so no task gathers a language.
    """
    known = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    # One row for each language, as many as the network has outputs.
    shares = known.groupBy("lang").agg((F.lit(4.0 * SAMPLE_DOCS) / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(1 << 30)
    words = F.regexp_extract_all("text", F.lit(rf"(\S{{1,{WINDOW_BYTES}}})"), F.lit(1))
    step = F.ceil(F.size("words") / SAMPLE_WORDS)
    order = Window.partitionBy("lang").orderBy("place", "doc_id", "text")
    rows = (
        known.select("doc_id", "lang", "text", F.coalesce(place, F.lit(0.0)).alias("place"))
        .join(F.broadcast(shares), "lang")
        .where("place < share")
        .withColumn("words", words)
        .select("doc_id", "lang", "place", F.array_join(F.filter("words", lambda w, i: i % step == 0), " ").alias("text"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= SAMPLE_DOCS)
    )
    table = rows.toArrow().sort_by([("lang", "ascending"), ("rank", "ascending")])
    return table.column("text").cast(pa.binary()).to_pylist(), table.column("lang").to_pylist()


def identify(docs: DataFrame, network: Network) -> DataFrame:
    """`doc_id`, `lang_pred` and `score` (its mean probability) for every row's whole text.

    Texts that are null or hold no letter are `und` with score 0, and so is every
    text if the network knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def work(batch: pa.RecordBatch) -> dict:
        known = shared.value
        numbers: dict[bytes, int] = {}
        texts = batch.column("text").cast(pa.binary())
        found = [
            np.array([numbers.setdefault(w, len(numbers)) for w in windows(text.as_py() if letters.as_py() else b"")], int)
            for text, letters in zip(texts, batch.column("letters"))
        ]
        sums = known.pooled(list(numbers)) if numbers else np.zeros((0, len(known.languages)))
        languages, scores = [], []
        for own in found:
            total = sums[own].sum(axis=0, dtype=float)
            best = int(total.argmax()) if len(own) and len(total) else -1
            languages.append(known.languages[best] if best >= 0 else "und")
            scores.append(float(total[best] / total.sum()) if best >= 0 else 0.0)
        return {"doc_id": batch.column("doc_id"), "lang_pred": languages, "score": scores}

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text", letters), work, "doc_id long, lang_pred string, score double"
    )

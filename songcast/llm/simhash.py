"""Near-duplicate documents by SimHash fingerprints.

A document's word shingles are hashed to 64 bits and vote on each bit of its
fingerprint, so similar texts get fingerprints that differ in few bits.
Fingerprints within `max_bits` are linked, and each connected group is one
class of near-duplicates.

Close fingerprints are found by pigeonhole blocks. The 64 bits are cut into
`max_bits + 3` blocks. Two fingerprints that differ in at most `max_bits` bits
agree in at least three blocks, so they meet in a join on one of the choices of
three blocks, and the Hamming distance then settles whether they are linked.
Only distinct fingerprints take part, so copies cost nothing.

A block key shared by very many distinct fingerprints would form a quadratic
number of pairs. These fingerprints meet instead at the values one bit away:
all that share such a value are within two bits of each other, and linking each
to the least of them gives the same groups with a linear number of rows.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songcast.llm.common import map_batches, saved, text_bytes
from songcast.llm.components import components

SEED = 42
# Block groups up to this size are compared pair by pair, larger ones by meeting values.
PAIRED_GROUP = 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Signed 64-bit SimHash of the lower-cased text's word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(run), SEED) for run in runs], "<u8")
    votes = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """`doc_id` and `fingerprint` (bigint) of every row. Null text counts as empty."""

    def work(batch: pa.RecordBatch) -> dict:
        prints = [fingerprint(t, shingle_words) for t in text_bytes(batch)]
        return {"doc_id": batch.column("doc_id"), "fingerprint": pa.array(prints, pa.int64())}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), work, "doc_id long, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _block_masks(max_bits: int) -> list[int]:
    """Masks of every choice of three blocks among `max_bits + 3`."""
    edges = np.linspace(0, 64, max_bits + 4).astype(int).tolist()
    blocks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(blocks, 3)]


def _meeting_values(value: Column, max_bits: int) -> Column:
    """Keys that two values share exactly when they differ in at most `max_bits` bits."""
    if max_bits == 2:
        flips = [0] + [_signed(1 << i) for i in range(64)]
        keys = [F.struct(F.lit(0).alias("bit"), value.bitwiseXOR(F.lit(f)).alias("key")) for f in flips]
    else:
        keys = [
            F.struct(F.lit(i).alias("bit"), value.bitwiseAND(F.lit(_signed(~(1 << i) & (2**64 - 1)))).alias("key"))
            for i in range(64)
        ]
    return F.explode(F.array(*keys))


def close_pairs(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between the rows of `nodes` (`node`, distinct `fingerprint`)
    whose connected groups are those of all pairs within `max_bits`."""
    keys = [
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("key"))
        for i, mask in enumerate(_block_masks(max_bits))
    ]
    blocks = nodes.select("node", "fingerprint", F.explode(F.array(*keys)).alias("k")).select(
        "node", "fingerprint", "k.choice", "k.key"
    )
    shared = blocks.groupBy("choice", "key").agg(F.count("*").alias("members")).where("members > 1")
    met = saved(blocks.join(shared, ["choice", "key"]))
    few = met.where(F.col("members") <= PAIRED_GROUP)
    other = few.select("choice", "key", F.col("node").alias("b"), F.col("fingerprint").alias("other"))
    pairs = (
        few.withColumnRenamed("node", "a")
        .join(other, ["choice", "key"])
        .where("a < b")
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_bits)
        .select("a", "b")
    )
    many = met.where(F.col("members") > PAIRED_GROUP).select("node", "fingerprint").distinct()
    meeting = many.select("node", _meeting_values(F.col("fingerprint"), max_bits).alias("k")).select("node", "k.*")
    centres = meeting.groupBy("bit", "key").agg(F.min("node").alias("a"), F.count("*").alias("n")).where("n > 1")
    stars = meeting.join(centres, ["bit", "key"]).where("node <> a").select("a", F.col("node").alias("b"))
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Class of near-duplicates of every document.

    Returns one row per input row: `doc_id`, `fingerprint` (bigint) and
    `component_id`, the smallest doc_id that links of at most `max_bits`
    differing bits reach. Texts without words, null ones included, have
    fingerprint zero and are linked like any other. Rows that repeat a doc_id
    each keep their own row; a null doc_id joins the class of its fingerprint
    and is null alone in it. Other columns are not used.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    prints = saved(fingerprints(docs, shingle_words))
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    # A repeated doc_id may own several fingerprints; links join them by that id.
    found = components(close_pairs(nodes.where("node is not null"), max_bits))
    classes = saved(
        nodes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    )
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")

"""Drop lines whose template recurs across documents.

Lines go down a tree of fixed depth: the number of tokens, then the leading tokens. What
reaches one leaf is alike enough to compare token by token. A position becomes a field
where the leaf's lines hold many values and none of them prevails, as names and places
do; tokens with a digit always are fields. Lines that agree in all other tokens share a
template. So "Written by Ann Smith for the news desk" and "Written by Tom Jones for the
news desk" meet once enough writers are known, while "The committee approved the budget"
and "The committee rejected the budget" stay two lines.

Only leaves with many different lines can have such fields. The tokens of their lines
are counted in Spark; all other lines are compared as a whole, by a hash. The first
document to hold a template keeps its lines; later documents lose theirs.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songcast.llm.common import map_batches, saved
from songcast.llm.repeats import without_repeats

LEADING_TOKENS = 2
# A position with so many values may be a field.
FIELD_VALUES = 8
# A template with fields needs so many constant tokens, or lines such as "Page 7" and "Page 8" would meet.
LEAST_CONSTANT = 4
# Very short lines, such as "Yes.", also recur by chance: those of fewer bytes go only when so many documents hold them.
SHORT_LINE_BYTES = 16
SHORT_LINE_DOCS = 10

_FIELD = 0
# Leaves are looked up in a table of so many bits, whatever their number.
_LEAF_BITS = 1 << 24
_DIGIT = re.compile(r"\d")


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - 2**63


def line_tokens(line: str) -> list[str | None]:
    """The line's tokens, None in place of those with a digit. If too few others remain for
    a template, all tokens stay as they are."""
    tokens = line.split()
    if not _DIGIT.search(line):
        return tokens
    masked = [None if _DIGIT.search(t) else t for t in tokens]
    return masked if len(tokens) - masked.count(None) >= LEAST_CONSTANT else tokens


def leaf_of(tokens: list[str | None]) -> int:
    return _hash("\n".join([str(len(tokens)), *(t or "" for t in tokens[:LEADING_TOKENS])]))


def held_lines(docs: DataFrame) -> DataFrame:
    """`doc_id`, `leaf`, `key` (a hash of all tokens), `short` and `units` (line numbers from
    0) for each different line of each document. Blank lines have none."""

    def work(batch: pa.RecordBatch) -> dict:
        found = []
        for text in batch.column("text"):
            own: dict[int, dict] = {}
            for i, line in enumerate((text.as_py() or "").split("\n")):
                tokens = line_tokens(line)
                if not tokens:
                    continue
                key = _hash("\n".join(t or "" for t in tokens))
                if key not in own:
                    short = len(line) < SHORT_LINE_BYTES and len(line.strip().encode("utf-8", "replace")) < SHORT_LINE_BYTES
                    own[key] = {"leaf": leaf_of(tokens), "key": key, "short": short, "units": []}
                own[key]["units"].append(i)
            found.append(list(own.values()))
        kind = pa.struct({"leaf": pa.int64(), "key": pa.int64(), "short": pa.bool_(), "units": pa.list_(pa.int32())})
        return {"doc_id": batch.column("doc_id"), "lines": pa.array(found, pa.list_(kind))}

    schema = "doc_id long, lines array<struct<leaf: long, key: long, short: boolean, units: array<int>>>"
    rows = map_batches(docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL"), work, schema, 1000)
    return rows.select("doc_id", F.inline("lines"))


def leaf_lines(docs: DataFrame, leaves: DataFrame) -> DataFrame:
    """`doc_id`, `unit`, `leaf`, `key` and `tokens` (hashes, 0 for fields) of all lines in `leaves`."""
    marked = np.zeros(_LEAF_BITS // 8, np.uint8)
    places = leaves.select(F.pmod("leaf", F.lit(_LEAF_BITS)).cast("int").alias("place")).distinct().toArrow()
    np.bitwise_or.at(marked, places.column("place").to_numpy() >> 3, (1 << (places.column("place").to_numpy() & 7)).astype(np.uint8))
    shared = docs.sparkSession.sparkContext.broadcast(marked.tobytes())

    def work(batch: pa.RecordBatch) -> dict:
        found, bits = [], shared.value
        for text in batch.column("text"):
            own = []
            for i, line in enumerate((text.as_py() or "").split("\n")):
                tokens = line_tokens(line)
                leaf = leaf_of(tokens) if tokens else 0
                place = leaf % _LEAF_BITS
                if tokens and bits[place >> 3] >> (place & 7) & 1:
                    hashes = [_FIELD if t is None else _hash(t) for t in tokens]
                    own.append({"unit": i, "leaf": leaf, "key": _hash("\n".join(t or "" for t in tokens)), "tokens": hashes})
            found.append(own)
        kind = pa.struct({"unit": pa.int32(), "leaf": pa.int64(), "key": pa.int64(), "tokens": pa.list_(pa.int64())})
        return {"doc_id": batch.column("doc_id"), "lines": pa.array(found, pa.list_(kind))}

    schema = "doc_id long, lines array<struct<unit: int, leaf: long, key: long, tokens: array<long>>>"
    rows = map_batches(docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL"), work, schema, 1000)
    return rows.select("doc_id", F.inline("lines")).join(leaves, "leaf", "left_semi")


def leaf_fields(lines: DataFrame) -> DataFrame:
    """`leaf` and `fields`, the positions from 0 that hold many values, none of them in over
    half of the leaf's different lines."""
    different = lines.groupBy("leaf", "key").agg(F.first("tokens").alias("tokens"))
    values = different.select("leaf", F.posexplode("tokens").alias("position", "token")).groupBy("leaf", "position", "token")
    positions = values.agg(F.count("*").alias("n")).groupBy("leaf", "position").agg(
        F.count("*").alias("values"), F.max("n").alias("most"), F.sum("n").alias("lines")
    )
    wanted = positions.where((F.col("values") >= FIELD_VALUES) & (2 * F.col("most") <= F.col("lines")))
    return wanted.groupBy("leaf").agg(F.collect_set("position").alias("fields"))


def recurring_lines(docs: DataFrame) -> DataFrame:
    """`doc_id` and `units`, the numbers of the lines whose template a document of smaller doc_id holds."""
    held = saved(held_lines(docs))
    limits = [F.min("doc_id").alias("first"), F.max("doc_id").alias("last")]
    # Rows that repeat a doc_id are one document.
    few = held.where("short").select("leaf", "key", "doc_id").distinct().groupBy("leaf", "key").agg(F.count("*").alias("docs"))
    keys = saved(held.groupBy("leaf", "key").agg(*limits, F.max("short").alias("short")))
    same = keys.where("first < last")
    same = same.where("not short").select("key", "first").union(
        same.where("short").join(few.where(F.col("docs") >= SHORT_LINE_DOCS), ["leaf", "key"]).select("key", "first")
    )
    whole = held.join(same, "key").where("doc_id > first").select("doc_id", F.explode("units").alias("unit"))

    crowded = saved(keys.groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") >= FIELD_VALUES).select("leaf"))
    lines = saved(leaf_lines(docs, crowded))
    general = F.transform("tokens", lambda t, i: F.when(F.array_contains("fields", i), F.lit(_FIELD)).otherwise(t))
    placed = lines.join(leaf_fields(lines), "leaf").withColumn("tokens", general)
    constant = F.size(F.filter("tokens", lambda t: t != _FIELD))
    placed = placed.where((constant >= LEAST_CONSTANT) & (2 * constant >= F.size("tokens")))
    placed = saved(placed.select("doc_id", "unit", F.xxhash64("leaf", "tokens").alias("key")))
    templates = placed.groupBy("key").agg(*limits).where("first < last").select("key", "first")
    alike = placed.join(templates, "key").where("doc_id > first").select("doc_id", "unit")
    return whole.union(alike).groupBy("doc_id").agg(F.sort_array(F.collect_set("unit")).alias("units"))


def cut_lines(text: bytes, numbers: list[int]) -> bytes:
    gone = set(numbers)
    return b"\n".join(line for i, line in enumerate(text.split(b"\n")) if i not in gone)


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """`docs` without the lines whose template an earlier document (smaller
    doc_id) holds. All rows and other columns stay.

    A text may become empty; a null text stays null. Rows that repeat a doc_id
    count as one document. Rows without a doc_id are left as they are.
    """
    return without_repeats(docs, recurring_lines(docs), cut_lines)

"""Units of text (lines or chunks) that an earlier document already holds."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from songcast.llm.common import saved


def repeated_units(units: DataFrame) -> DataFrame:
    """Units that share a key with a document of smaller doc_id.

    `units` has one row per `doc_id`, `unit` (its number in the text) and
    `key`. Returns `doc_id` and `units`, the sorted numbers. Each key is
    reduced to its first and last document before the shuffle, and only keys
    of several documents are joined back, so a key that a third of all
    documents share costs no more rows than it has.
    """
    units = units.where("doc_id is not null")
    limits = [F.min("doc_id").alias("first"), F.max("doc_id").alias("last")]
    shared = saved(units.groupBy("key").agg(*limits).where("first < last").select("key", "first"))
    later = units.join(shared, "key").where("doc_id > first")
    return later.groupBy("doc_id").agg(F.sort_array(F.collect_set("unit")).alias("units"))


def without_repeats(docs: DataFrame, repeated: DataFrame, cut: Callable[[bytes, list[int]], bytes]) -> DataFrame:
    """`docs` with `cut(text, units)` in place of each text that has repeated
    units; other rows and columns stay as they are."""

    def rebuild(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        pairs = zip(texts.cast(pa.binary()).to_pylist(), repeated.to_pylist())
        return pa.array([cut(t, r) if t and r else t for t, r in pairs], pa.binary()).cast(pa.string())

    joined = docs.alias("d").join(repeated.alias("r"), F.col("d.doc_id") == F.col("r.doc_id"), "left")
    text = F.arrow_udf(rebuild, StringType())(F.col("d.text"), F.col("r.units")).alias("text")
    return joined.select(*[text if c == "text" else F.col(f"d.`{c}`") for c in docs.columns])

"""Readers and small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from songcast.workspace import shared_root


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def saved(df: DataFrame) -> DataFrame:
    """`df` computed once and kept in the shared checkpoint folder, so later
    steps neither repeat its work nor depend on a single executor."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], dict], schema: str, rows: int = 10_000) -> DataFrame:
    """Apply `work` to Arrow batches of at most `rows` rows of `df`; it returns columns by name."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                yield pa.RecordBatch.from_pydict(work(batch.slice(start, rows)))

    return df.mapInArrow(run, schema)


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The column's texts in UTF-8; null counts as empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]

"""Published tables that streaming jobs keep current.

`KeyedUpdates` is a table of running values per key, published after each
micro-batch. Every batch appends only the keys it changed, to its own
`batch_id=<n>` partition; readers take each key's row from the highest
batch. A batch that is replayed after a failure rewrites its own partition
with the same values, so replays never double-count, and the cost of a
batch grows with the keys it touched, not with the table.

So that readers do not re-aggregate an ever-growing log, every
`compact_every` batches the current values are written as a snapshot
(`<path>_snapshots/upto=<n>`), and a marker row is appended once the
snapshot is complete. Readers start from the latest marked snapshot and list
only the two groups of batches (`epoch=<n>`) that can hold later ones.
`compact_every` must stay the same for the life of a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class KeyedUpdates:
    """A key/value table published as per-batch partitions of updated keys."""

    def __init__(self, path: str, keys: list[str], values: list[str], compact_every: int = 20):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.values = list(values)
        self.compact_every = int(compact_every)

    def _epoch(self, batch_id: int) -> int:
        return batch_id // self.compact_every if self.compact_every else 0

    @property
    def snapshots(self) -> str:
        return self.path + "_snapshots"

    @property
    def markers(self) -> str:
        return self.path + "_snapshot_markers"

    def publish(self, updates: DataFrame, batch_id: int) -> None:
        """Write one batch's updated keys (idempotent per `batch_id`), and
        compact every `compact_every` batches."""
        updates.select(*self.keys, *self.values).write.mode("overwrite").parquet(
            f"{self.path}/epoch={self._epoch(int(batch_id))}/batch_id={int(batch_id)}"
        )
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(updates.sparkSession, int(batch_id))

    def _latest_snapshot(self, spark: SparkSession, before: int | None = None) -> int | None:
        try:
            marks = spark.read.parquet(self.markers)
        except AnalysisException:
            return None
        if before is not None:
            marks = marks.filter(F.col("upto") < F.lit(before))
        # One tiny aggregate over the marker rows.
        return marks.agg(F.max("upto")).first()[0]

    def _latest(self, spark: SparkSession, upto: int | None = None, before: int | None = None) -> DataFrame | None:
        """Latest values from the last snapshot before `before` plus the log
        after it (up to `upto`)."""
        snap = self._latest_snapshot(spark, before)
        recent = "" if snap is None else f"/epoch={{{self._epoch(snap)},{self._epoch(snap) + 1}}}"
        try:
            log = spark.read.option("basePath", self.path).parquet(self.path + recent)
        except AnalysisException:
            log = None
        parts = []
        if log is not None:
            if snap is not None:
                log = log.filter(F.col("batch_id") > F.lit(snap))
            if upto is not None:
                log = log.filter(F.col("batch_id") <= F.lit(upto))
            parts.append(log.select(*self.keys, *self.values, "batch_id"))
        if snap is not None:
            base = spark.read.parquet(f"{self.snapshots}/upto={snap}")
            parts.append(base.select(*self.keys, *self.values, F.lit(snap).cast("int").alias("batch_id")))
        if not parts:
            return None
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*self.values), F.col("batch_id")).alias("_latest"))
        return latest.select(*self.keys, *[F.col(f"_latest.{v}").alias(v) for v in self.values])

    def compact(self, spark: SparkSession, batch_id: int) -> None:
        """Write the values as of `batch_id` as a snapshot, then mark it."""
        current = self._latest(spark, upto=batch_id, before=batch_id)
        if current is None:
            return
        current.write.mode("overwrite").parquet(f"{self.snapshots}/upto={batch_id}")
        spark.createDataFrame([(batch_id,)], "upto int").write.mode("append").parquet(self.markers)

    def before(self, spark: SparkSession, batch_id: int, schema: str) -> DataFrame:
        """The latest value of every key published by batches before `batch_id`."""
        latest = self._latest(spark, upto=int(batch_id) - 1, before=int(batch_id)) if batch_id > 0 else None
        return latest if latest is not None else spark.createDataFrame([], schema)

    def current(self, spark: SparkSession, schema: str) -> DataFrame:
        """The latest value of every key published so far."""
        latest = self._latest(spark)
        return latest if latest is not None else spark.createDataFrame([], schema)

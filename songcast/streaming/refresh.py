"""Merging streamed engagement counts into the written training table.

The training table's catalogue and sales side is fixed; its `jam_count` and
`taste_count` change as jam and listening lines arrive. The song-sale pairs are
therefore written once, without counts. Each micro-batch publishes the running
totals of the tracks and songs it touched, and readers join the latest totals to
the pairs. A batch thus costs what it changed and rewrites no earlier file.
Totals, not increments, are merged, so replaying a batch after a failure gives
the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from songcast import schemas, workspace
from songcast.operators import cleaning, linking
from songcast.streaming.tables import KeyedUpdates

_COUNTS = ["jam_count", "taste_count"]


class TrainingTableRefresh:
    """A training table whose counts streams keep current."""

    def __init__(self, path: str, compact_every: int = 20):
        self.path = path.rstrip("/")
        self.totals = KeyedUpdates(self.path + "_totals", ["kind", "key"], ["total"], compact_every)

    def initialise(self, spark: SparkSession, training: DataFrame) -> None:
        """Write the song-sale pairs of `training`, unless a previous run did."""
        if not workspace.is_complete(spark, self.path):
            training.drop(*_COUNTS).write.mode("overwrite").parquet(self.path)

    def table(self, spark: SparkSession) -> DataFrame:
        """The training table with the counts merged so far."""
        totals = self.totals.current(spark, "kind string, key string, total bigint")
        jams = totals.where("kind = 'jam'").select(F.col("key").alias("track_id"), F.col("total").alias("jam_count"))
        plays = totals.where("kind = 'play'").select(F.col("key").alias("song_id"), F.col("total").alias("taste_count"))
        pairs = spark.read.parquet(self.path)
        counted = linking.join_play_totals(linking.join_jam_counts(pairs, jams), plays)
        return cleaning.fill_missing_counts(counted).select(schemas.TRAINING_TABLE.fieldNames())

    def merge(self, updates: DataFrame, batch_id: int) -> None:
        """Merge one batch of (kind, key, total) running totals."""
        self.totals.publish(updates, batch_id)

    def start(
        self, jams: DataFrame, plays: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start merging jam and listening lines into the table: every
        `interval`, or once over everything that has arrived."""
        jam_events = jams.select(F.lit("jam").alias("kind"), F.col("track_id").alias("key"), F.lit(1).cast("bigint").alias("n"))
        play_events = cleaning.filter_valid_plays(plays).select(
            F.lit("play").alias("kind"), F.col("song_id").alias("key"), F.col("play_count").cast("bigint").alias("n")
        )
        totals = jam_events.unionByName(play_events).groupBy("kind", "key").agg(F.sum("n").alias("total"))
        writer = totals.writeStream.outputMode("update").foreachBatch(self.merge).option("checkpointLocation", checkpoint)
        writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
        return writer.start()

    def run(self, spark: SparkSession, jams: DataFrame, plays: DataFrame, checkpoint: str) -> DataFrame:
        """Merge all jam and listening lines that have arrived; returns the table."""
        self.start(jams, plays, checkpoint).awaitTermination()
        return self.table(spark)

"""Times when a track was jammed again and again.

A burst is a longest run of jams in which each comes less than a gap after the one
before. Any jams within one stretch of that length belong together, so they are first
added up to one span for each track and stretch; a track has few of these however
often it is jammed. Spans less than a gap apart then merge.

Merged spans can be merged again with later ones, in any order. A stream thus keeps
only each track's spans, and a late line extends or joins them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from songcast.streaming.tables import KeyedUpdates

GAP_SECONDS = 24 * 3600
_SPAN = "struct<burst_start: timestamp, burst_end: timestamp, jams: bigint>"
SPANS = f"track_id string, spans array<{_SPAN}>"


def jam_spans(jams: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Jams (`track_id`, `jammed_at`) of each stretch of `gap` seconds as one span."""
    stretch = F.floor(F.unix_micros("jammed_at") / F.lit(gap * 1_000_000))
    return jams.groupBy("track_id", stretch.alias("stretch")).agg(
        F.min("jammed_at").alias("burst_start"), F.max("jammed_at").alias("burst_end"), F.count("*").alias("jams")
    ).drop("stretch")


def merged_spans(spans: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Spans of a track that lie less than `gap` seconds apart, as one."""
    ordered = Window.partitionBy("track_id").orderBy("burst_start", "burst_end")
    earlier = F.max(F.unix_micros("burst_end")).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.unix_micros("burst_start") - earlier >= F.lit(gap * 1_000_000), F.lit(True))
    numbered = spans.withColumn("apart", apart.cast("int")).withColumn("burst", F.sum("apart").over(ordered))
    return numbered.groupBy("track_id", "burst").agg(
        F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"), F.sum("jams").alias("jams")
    ).drop("burst")


def bursts(spans: DataFrame) -> DataFrame:
    """The merged spans that hold at least two jams."""
    return spans.where("jams > 1").select("track_id", "burst_start", "burst_end", "jams")


def jam_bursts(jams: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """All bursts of a table of jam lines; re-sent jams count once."""
    unique = jams.where("jammed_at IS NOT NULL").groupBy("jam_id").agg(F.min(F.struct("track_id", "jammed_at")).alias("jam"))
    return bursts(merged_spans(jam_spans(unique.select("jam.*"), gap), gap))


class BurstTable:
    """The bursts published at `path`, which each batch of new jams brings up to date."""

    def __init__(self, path: str, gap: int = GAP_SECONDS):
        self.table = KeyedUpdates(path, ["track_id"], ["spans"])
        self.gap = gap

    def add(self, jams: DataFrame, batch_id: int) -> None:
        """Merge jams that no earlier batch held. A repeated batch gives the same table."""
        fresh = jam_spans(jams, self.gap)
        known = self.table.before(jams.sparkSession, batch_id, SPANS)
        touched = known.join(fresh.select("track_id").distinct(), "track_id", "left_semi")
        spans = fresh.unionByName(touched.select("track_id", F.inline("spans")))
        packed = F.sort_array(F.collect_list(F.struct("burst_start", "burst_end", "jams"))).alias("spans")
        self.table.publish(merged_spans(spans, self.gap).groupBy("track_id").agg(packed), batch_id)

    def start(self, jams: DataFrame, checkpoint: str, interval: str | None = None) -> StreamingQuery:
        """Start merging arriving jam lines: every `interval`, or all that have arrived.
        Each jam counts once, however late it is sent again."""
        unique = jams.where("jammed_at IS NOT NULL").select("jam_id", "track_id", "jammed_at").dropDuplicates(["jam_id"])
        writer = unique.writeStream.foreachBatch(self.add).option("checkpointLocation", checkpoint)
        return (writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start()

    def current(self, spark: SparkSession) -> DataFrame:
        """The bursts of all jams so far."""
        return bursts(self.table.current(spark, SPANS).select("track_id", F.inline("spans")))

"""Aggregations and joins that link songs, sales, jams and plays.

Engagement counts are aggregated per key *before* they are joined, so
Spark's partial (map-side) aggregation absorbs hot keys such as a track
that gets a large share of all jams, and each join sees one row per key on
its count side. Join strategies are left to adaptive query execution:
every side grows with the data, so nothing is broadcast by hint; AQE turns
a join into a broadcast only when the runtime size is under
`spark.sql.autoBroadcastJoinThreshold`. It can split a hot artist, track or song
only when both sides are plain shuffles, so the jobs write means and counts
first and join the written tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songcast import schemas
from songcast.functions import names
from songcast.operators import cleaning


def artist_averages(parsed_songs: DataFrame) -> DataFrame:
    """Mean of each feature per artist over the values present.

    A feature without any value on the artist's rows gives null. Columns
    follow the stored order of the artist-means table.
    """
    return parsed_songs.groupBy("artist_id").agg(
        *[F.avg(c).alias(f"avg_{c}") for c in schemas.AVERAGE_ORDER]
    )


def join_artist_averages(songs: DataFrame, averages: DataFrame) -> DataFrame:
    """Attach the artist's means; songs of artists without means drop out."""
    return songs.join(averages, "artist_id", "inner")


def merge_songs(parsed_songs: DataFrame, averages: DataFrame | None = None, mode: str = "basic") -> DataFrame:
    """The 17-field merged song table: names normalised in `mode` (basic by
    default) from the raw catalogue names, parsed (unrepaired) features and
    the artist's repaired means. Computes the means when none are given."""
    if averages is None:
        averages = artist_averages(parsed_songs)
    repaired = cleaning.repair_artist_averages(averages)
    songs = names.normalize_names(parsed_songs, mode=mode)
    return join_artist_averages(songs, repaired).select(schemas.MERGED_SONGS.fieldNames())


def jam_counts(jams: DataFrame) -> DataFrame:
    """Jam rows per track id (exact text); every copy counts."""
    return jams.groupBy("track_id").agg(F.count(F.lit(1)).alias("jam_count"))


def play_totals(valid_plays: DataFrame) -> DataFrame:
    """Sum of valid play counts per song as a 64-bit integer."""
    return valid_plays.groupBy("song_id").agg(F.sum(F.col("play_count").cast("bigint")).alias("taste_count"))


def join_downloads(songs: DataFrame, downloads: DataFrame) -> DataFrame:
    """Pair songs with sales of equal (already normalised) artist and title.

    Null names never pair. Repeated names multiply rows on both sides.
    """
    return songs.join(downloads, ["artist_name", "title"], "inner")


def join_jam_counts(df: DataFrame, counts: DataFrame, how: str = "left") -> DataFrame:
    return df.join(counts, "track_id", how)


def join_play_totals(df: DataFrame, totals: DataFrame, how: str = "left") -> DataFrame:
    return df.join(totals, "song_id", how)


TRAINING_COLUMNS = schemas.TRAINING_TABLE.fieldNames()


def join_all_inner(songs: DataFrame, downloads: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """The strictest linking: songs with all six features present (no
    repair), inner-joined to sales by name, then to jam counts by track and
    play totals by song. Songs without jams or plays drop out."""
    complete = cleaning.drop_incomplete_rows(songs, schemas.FEATURES)
    pairs = join_downloads(complete, downloads)
    return join_play_totals(join_jam_counts(pairs, counts, "inner"), totals, "inner")


def build_training_table(
    repaired_songs: DataFrame,
    downloads: DataFrame,
    jam_count_table: DataFrame,
    play_total_table: DataFrame,
) -> DataFrame:
    """Songs (names normalised, features repaired) paired with valid sales,
    then the jam and play counts attached by track and by song (0 when
    unmatched). Returns the 15 training-table columns."""
    pairs = join_downloads(repaired_songs, downloads)
    with_counts = join_play_totals(join_jam_counts(pairs, jam_count_table), play_total_table)
    return cleaning.fill_missing_counts(with_counts).select(TRAINING_COLUMNS)


def lookup_features(queries: DataFrame, store: DataFrame) -> DataFrame:
    """Left-join requests to the store by key; unmatched requests keep one
    row with `matched` false and null values. Null keys match nothing.

    A request batch is small and the store grows with the catalogue. The
    preserved (request) side of a left join cannot be broadcast, so for a
    batch the store is first reduced to the requested keys with a semi
    join, whose small key side adaptive execution can broadcast. The store
    is then scanned once but never shuffled. A streaming batch joins the
    fixed store directly.
    """
    if not queries.isStreaming:
        wanted = queries.select("key").filter(F.col("key").isNotNull()).distinct()
        store = store.join(wanted, "key", "left_semi")
    marked = store.withColumn("matched", F.lit(True))
    joined = queries.join(marked, "key", "left")
    return joined.withColumn("matched", F.coalesce(F.col("matched"), F.lit(False)))

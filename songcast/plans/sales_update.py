"""A training table that follows new sales deliveries without being rebuilt.

A delivery replaces the one before; catalogue, jams and plays stay as they are. The
table keeps the sales it was built from. A new delivery is compared with them, copies
included, and only artists and titles with a difference are joined to songs again.
Their rows go to a new version beside the earlier ones, together with the list of these
names; readers leave out what a later version replaces. No earlier file is rewritten.

A version counts once its marker is written, which comes last: an interrupted update
leaves the table as it was and is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from songcast import schemas, workspace
from songcast.operators import cleaning, linking
from songcast.plans import build

NAMES = ["artist_name", "title"]
SALE = [*NAMES, "mean_price", "downloads", "confidence"]
_COLUMNS = schemas.TRAINING_TABLE.fieldNames()


class FollowingTable:
    """The training table at `path` for fixed `songs` (names normalised, features
    repaired), jam counts and play totals."""

    def __init__(self, path: str, songs: DataFrame, jam_counts: DataFrame, play_totals: DataFrame):
        self.path = path.rstrip("/")
        self.songs, self.jam_counts, self.play_totals = songs, jam_counts, play_totals
        self.spark = songs.sparkSession

    def version(self) -> int:
        """The number of the last complete version, 0 when there is none."""
        try:
            return self.spark.read.parquet(f"{self.path}/complete").agg(F.max("version")).first()[0] or 0
        except AnalysisException:
            return 0

    def _linked(self, sales: DataFrame) -> DataFrame:
        """Training rows of `sales`, with all other columns of it."""
        songs = self.songs.join(sales.select(NAMES).distinct(), NAMES, "left_semi")
        pairs = linking.join_downloads(songs, sales)
        counted = linking.join_play_totals(linking.join_jam_counts(pairs, self.jam_counts), self.play_totals)
        return cleaning.fill_missing_counts(counted)

    def _sales(self, version: int) -> DataFrame:
        if not version:
            return self.spark.createDataFrame([], "artist_name string, title string, mean_price double, "
                                              "downloads int, confidence string, copies bigint")
        return self.spark.read.parquet(f"{self.path}/sales/version={version}")

    def update(self, delivery: DataFrame) -> DataFrame:
        """Bring the table up to date with a delivery of raw sales lines.

        Returns the distinct training rows whose number of copies changed, with
        `copies_before` and `copies_after`. The same delivery again changes nothing.
        """
        before = self.version()
        version = before + 1
        counted = cleaning.valid_downloads(delivery).groupBy(SALE).agg(F.count("*").alias("copies"))
        counted.write.mode("overwrite").parquet(f"{self.path}/sales/version={version}")
        zero = F.lit(0).cast("bigint")
        old = self._sales(before).select(*SALE, F.col("copies").alias("copies_before"), zero.alias("copies_after"))
        new = self._sales(version).select(*SALE, zero.alias("copies_before"), F.col("copies").alias("copies_after"))
        copies = [F.sum(c).alias(c) for c in ("copies_before", "copies_after")]
        changed = workspace.kept(old.union(new).groupBy(SALE).agg(*copies).where("copies_before <> copies_after"))
        changes = self._linked(changed).groupBy(_COLUMNS).agg(*copies)
        if changed.isEmpty():
            return changes
        names = changed.select(NAMES).distinct()
        names.write.mode("overwrite").parquet(f"{self.path}/names/version={version}")
        current = self._sales(version).join(names, NAMES, "left_semi")
        rows = self._linked(current.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))))
        rows.select(_COLUMNS).write.mode("overwrite").parquet(f"{self.path}/rows/version={version}")
        self.spark.createDataFrame([(version,)], "version int").write.mode("append").parquet(f"{self.path}/complete")
        return changes

    def table(self) -> DataFrame:
        """The training table as of the last complete version."""
        last = self.version()
        if not last:
            return self.spark.createDataFrame([], schemas.TRAINING_TABLE)
        rows, names = (self.spark.read.parquet(f"{self.path}/{t}").where(F.col("version") <= last) for t in ("rows", "names"))
        latest = names.groupBy(NAMES).agg(F.max("version").alias("latest"))
        return rows.join(latest, NAMES).where("version = latest").select(_COLUMNS)


def following_table(spark: SparkSession, tables_dir: str, path: str) -> FollowingTable:
    """The table at `path` over the songs, jams and plays of `tables_dir`."""
    songs = cleaning.impute_from_artist_averages(build.written_merged_songs(spark, tables_dir))
    return FollowingTable(path, songs, *build.written_counts(spark, tables_dir))

"""Keeping the serving store current while sales lines arrive.

The catalogue is fixed. Each micro-batch links its sales lines to the songs and
appends the store rows that no earlier batch holds, in a folder of its own, so
earlier rows are never touched and a replayed batch rewrites only its own. Lines
that are not valid for linking go to a quarantine table with their raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songcast import schemas
from songcast.operators import cleaning, linking
from songcast.plans import build

_STORED = T.StructType(schemas.FEATURE_STORE.fields + [T.StructField("batch_id", T.LongType())])


class GrowingStore:
    """A feature store that arriving sales extend, for `songs` with normalised
    names and repaired features."""

    def __init__(self, path: str, songs: DataFrame):
        self.rows_path = path.rstrip("/") + "/rows"
        self.quarantine_path = path.rstrip("/") + "/quarantine"
        self.songs = songs

    def add(self, sales: DataFrame, batch_id: int) -> None:
        """Add the store rows that follow from one batch of raw sales lines."""
        spark = sales.sparkSession
        _, is_valid = cleaning.download_flags()
        sales.where(~is_valid).write.mode("overwrite").parquet(f"{self.quarantine_path}/batch_id={int(batch_id)}")
        rows = build.build_feature_store(linking.join_downloads(self.songs, cleaning.valid_downloads(sales)))
        if batch_id > 0:
            # Only store rows of the batch's own keys can equal its rows.
            keys = rows.select(F.col("key").alias("new_key")).distinct()
            earlier = spark.read.schema(_STORED).parquet(self.rows_path).where(F.col("batch_id") < int(batch_id))
            known = earlier.join(keys, F.col("key").eqNullSafe(F.col("new_key")), "left_semi")
            rows = rows.subtract(known.select(rows.columns))
        rows.write.mode("overwrite").parquet(f"{self.rows_path}/batch_id={int(batch_id)}")

    def table(self, spark: SparkSession) -> DataFrame:
        """The store rows of all batches so far, each distinct row once."""
        return spark.read.schema(_STORED).parquet(self.rows_path).select(build.STORE_COLUMNS)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """The sales lines that were not valid, as they arrived."""
        return spark.read.schema(schemas.DOWNLOAD_STATS).parquet(self.quarantine_path)

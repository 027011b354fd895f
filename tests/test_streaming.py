"""Streaming jobs over landing folders fed in several batches, with a stop
and a resume in the middle; the final results equal the batch jobs."""

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import diff
from songcast import schemas
from songcast.plans import build
from songcast.streaming.refresh import TrainingTableRefresh


def _land(df, folder, parts, order_col=None):
    """Write `df` into `folder` as `parts` Parquet files in `order_col` order."""
    order = F.col(order_col) if order_col else F.monotonically_increasing_id()
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i:03d}")


def _files(folder):
    return sorted(os.path.join(folder, d) for d in os.listdir(folder))


def test_refresh_batch_replay_is_idempotent(spark, tiny, scratch):
    refresh = TrainingTableRefresh(os.path.join(scratch, "table"))
    refresh.initialise(spark, build.build_training_table(spark, tiny))
    updates = spark.createDataFrame(
        [("jam", r["track_id"], 7) for r in build.build_training_table(spark, tiny).limit(3).collect()]
        + [("play", r["song_id"], 11) for r in build.build_training_table(spark, tiny).limit(2).collect()],
        "kind string, key string, total bigint",
    )
    refresh.merge(updates, 0)
    once = refresh.table(spark).collect()
    refresh.merge(updates, 0)
    twice = refresh.table(spark).collect()
    a, b = diff(once, twice)
    assert not a and not b
    assert sum(r["jam_count"] == 7 for r in once) >= 3


def test_published_table_compaction_keeps_latest_values(spark, scratch):
    from songcast.streaming.tables import KeyedUpdates

    table = KeyedUpdates(os.path.join(scratch, "kv"), ["k"], ["v"], compact_every=2)
    expected = {}
    for batch in range(7):
        rows = [(f"k{(batch * 3 + i) % 5}", batch * 10 + i) for i in range(3)]
        for k, v in rows:
            expected[k] = v
        df = spark.createDataFrame(rows, "k string, v bigint")
        table.publish(df, batch)
        if batch == 4:
            table.publish(df, batch)  # a replayed batch rewrites the same values
        got = {r["k"]: r["v"] for r in table.current(spark, "k string, v bigint").collect()}
        assert got == expected
    assert os.path.isdir(os.path.join(scratch, "kv_snapshots", "upto=6"))


def test_refresh_batch_leaves_earlier_files_alone(spark, tiny, scratch):
    refresh = TrainingTableRefresh(os.path.join(scratch, "table"))
    refresh.initialise(spark, build.build_training_table(spark, tiny))
    track = refresh.table(spark).first()["track_id"]
    refresh.merge(spark.createDataFrame([("jam", track, 5)], "kind string, key string, total bigint"), 0)

    def files():
        found = (os.path.join(d, f) for d, _, names in os.walk(scratch) for f in names)
        return {f: os.stat(f).st_mtime_ns for f in found}

    before = files()
    refresh.merge(spark.createDataFrame([("jam", track, 6)], "kind string, key string, total bigint"), 1)
    after = files()
    assert before.items() <= after.items()
    assert {r["jam_count"] for r in refresh.table(spark).where(f"track_id = '{track}'").collect()} == {6}


def test_growing_store_adds_each_row_once(spark, scratch):
    from songcast.streaming.store import GrowingStore

    # Sales lines and a song made up for this test.
    features = ", ".join(f"0.5D AS {c}" for c in schemas.FEATURES)
    songs = spark.sql(f"SELECT 'ann' AS artist_name, 'sun' AS title, {features}")
    store = GrowingStore(scratch, songs)

    def add(batch, *lines):
        store.add(spark.createDataFrame(list(lines), schemas.DOWNLOAD_STATS), batch)

    add(0, ("Ann", "Sun", "1.5", "10", "good"), ("Ann", "Sun", "1.5", "10", "good"), ("Ann", "Sun", "x", "1", "good"))
    add(1, ("ANN", "sun", "1.5", "10", "poor"), ("Ann", "Sun", "1.5", "11", "good"), (None, None, None, None, None))
    add(1, ("ANN", "sun", "1.5", "10", "poor"), ("Ann", "Sun", "1.5", "11", "good"), (None, None, None, None, None))
    add(2, ("Bob", "Sun", "1.5", "10", "good"))
    assert sorted((r["key"], r["downloads"]) for r in store.table(spark).collect()) == [("ann_sun", 10), ("ann_sun", 11)]
    assert {r["mean_price"] for r in store.quarantine(spark).collect()} == {"x", None}

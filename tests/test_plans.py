"""Plan checks: table jobs stay inside the JVM (no Python UDF), never form
a Cartesian product, and read only the columns they need."""

import pytest

from registry import job
from songcast import schemas

TABLE_JOBS = [
    "parsed_song_info", "download_validity", "valid_downloads", "valid_play_triplets", "parsed_query_lines",
    "artist_feature_averages", "repaired_artist_averages", "jam_counts", "play_totals", "listeners_per_song",
    "approx_listeners_per_song", "conflicting_track_rows", "missing_value_profile", "artists_without_values",
    "normalisation_collisions", "artist_engagement_summary", "unlinked_downloads", "name_match_rates",
    "raw_input_quality", "jamming_users_per_track",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_no_python_or_cartesian(spark, tiny, name):
    plan = _plan(job(name)(spark, tiny))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, forbidden


def test_scan_reads_only_needed_columns(spark, tiny):
    from songcast.plans import build

    plan = _plan(build.jam_counts(spark, tiny))
    assert "ReadSchema: struct<track_id:string>" in plan or "struct<track_id:string>" in plan
    plan = _plan(build.play_totals(spark, tiny))
    assert "user_id" not in plan.split("ReadSchema")[-1].split(">")[0]


def test_reports_read_only_their_columns_of_a_written_table(spark, tiny):
    from songcast.plans import build

    plan = _plan(build.written_training_table(spark, tiny).select("downloads"))
    assert "ReadSchema: struct<downloads:int>" in plan


def test_single_fits_use_all_cores_and_keep_every_row(spark):
    from songcast.plans import modeling

    rows = modeling.spread(spark.range(1000).coalesce(1))
    assert rows.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert rows.count() == rows.distinct().count() == 1000
    rows.unpersist()


def test_hot_keys_are_pre_aggregated_before_the_shuffle(spark, tiny):
    from songcast.plans import build, reports

    for df in (build.jam_counts(spark, tiny), build.play_totals(spark, tiny), reports.listeners_per_song(spark, tiny)):
        plan = _plan(df)
        assert "partial_" in plan
    approx = _plan(reports.approx_listeners_per_song(spark, tiny))
    assert "partial_hll_sketch_agg" in approx  # its sketches of few values are small


def test_songs_of_a_hot_artist_are_split(spark, scratch):
    from songcast.plans import build

    # A made-up catalogue in which one artist has nearly all songs.
    songs = spark.range(40_000).selectExpr(
        "concat('T', id) AS track_id", "if(id % 50 = 0, concat('A', id), 'hot') AS artist_id", "concat('S', id) AS song_id",
        "uuid() AS artist_name", "uuid() AS title", "'1' AS duration", "'1' AS loudness", "'1' AS tempo",
        "'1' AS artist_familiarity", "'1' AS artist_hotness", "'1' AS song_hotness", "'2000' AS year",
    )
    songs.repartition(8).write.parquet(f"{scratch}/song_info.parquet")
    for name in ("download_stats", "jam_links", "play_triplets"):
        spark.createDataFrame([], schemas.RAW_TABLES[name]).write.parquet(f"{scratch}/{name}.parquet")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        merged = build.build_merged_songs(spark, scratch)
        assert len(merged.collect()) == 40_000
        assert "skew=true" in _plan(merged)
    finally:
        for key in settings:
            spark.conf.unset(key)

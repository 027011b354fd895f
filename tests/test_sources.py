"""Raw text scans and the written-table round trip."""

import os

import pytest
from pyspark.sql import functions as F

from compare import diff
from songcast import schemas
from songcast.operators import cleaning
from songcast.plans import build, reports
from songcast.sources import written


def _write(path, lines):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_written_training_table_reads_back_the_same_rows(spark, odd, scratch):
    df = build.build_training_table(spark, odd)
    odd_rows = spark.createDataFrame(
        [("", 'quote"d', "T,1", "S\\1", None, 0.5, 1.0, -2.0, 0.0, 100.0, 1.0, 3, "", 0, 5)],
        schemas.TRAINING_TABLE,
    )
    both = df.unionByName(odd_rows)
    path = os.path.join(scratch, "training")
    written.write_training_table(both, path)
    back = written.read_training_file(spark, path, "named15")
    a, b = diff(back.collect(), both.collect())
    assert not a and not b


def test_merged_songs_resume_from_written_table(spark, tiny):
    first = build.merged_songs(spark, tiny)
    again = build.written_merged_songs(spark, tiny)
    a, b = diff(first.collect(), again.collect())
    assert not a and not b


def test_approx_listeners_within_bounds(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    exact = reports.listeners_per_song(spark, tables_dir).select("song_id", "listeners")
    approx = reports.approx_listeners_per_song(spark, tables_dir)
    joined = exact.join(approx, "song_id", "full")
    assert joined.filter(F.col("listeners").isNull() | F.col("listeners_estimate").isNull()).count() == 0
    err = F.abs(F.col("listeners_estimate") - F.col("listeners"))
    assert joined.filter(err > F.greatest(F.lit(1.0), F.col("listeners") * 0.1)).count() == 0


def test_raw_quality_counts_empty_tables(spark, scratch):
    for name, schema in schemas.RAW_TABLES.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    rows = {r["table_name"]: tuple(r)[1:] for r in reports.raw_input_quality(spark, scratch).collect()}
    # jam_users has no parsing or validity rule, so the report leaves it out.
    assert rows == {name: (0, 0, 0) for name in schemas.RAW_TABLES if name != "jam_users"}


def test_layout_by_position_and_inferred_scan(spark, tiny, scratch):
    from songcast.plans import build as jobs_build

    left = jobs_build.build_left_join_dataset(spark, tiny)
    path = os.path.join(scratch, "renamed")
    # Same data under other header names, as an older export might carry.
    left.toDF(*[f"c{i}" for i in range(len(left.columns))]).write.option("header", True).csv(path)
    inferred = written.scan_training_csv(spark, path)
    assert inferred.columns == [f"c{i}" for i in range(len(left.columns))]
    relaid = cleaning.apply_layout(inferred, "numeric11")
    assert relaid.schema == schemas.NUMERIC11
    a, b = diff(relaid.collect(), left.collect())
    assert not a and not b
    with pytest.raises(ValueError):
        cleaning.apply_layout(inferred, "inner13")

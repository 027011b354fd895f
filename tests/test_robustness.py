"""Odd text survives reading and writing, and changed inputs lead to new tables.

All rows here are made up for the tests."""

import os
import shutil

from songcast.functions import parsing
from songcast.operators import models
from songcast.plans import build, modeling
from songcast.sources import written


def test_integers_end_with_their_digits(spark):
    rows = spark.createDataFrame([("5",), ("5\n",), ("5\r",), ("\n5",)], "n string")
    assert [r[0] for r in rows.select(parsing.parse_int("n")).collect()] == [5, None, None, None]


def test_written_text_reads_back_unchanged(spark, scratch):
    values = ["a\nb", "c\r\nd", "\\N", "100%", "%0A", "%25", 'say "x", \\', "", None, " padded "]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    written.write_csv(df, os.path.join(scratch, "t"), header=True)
    back = written.read_csv(spark, os.path.join(scratch, "t"), df.schema, header=True)
    assert [r.v for r in back.orderBy("i").collect()] == values


def test_changed_raw_tables_lead_to_new_written_tables(spark, tiny, scratch):
    for name in ("song_info", "download_stats", "jam_links", "play_triplets"):
        shutil.copyfile(os.path.join(tiny, f"{name}.parquet"), os.path.join(scratch, f"{name}.parquet"))
    before = build.written_feature_store(spark, scratch).count()
    assert build.merged_songs_path(spark, scratch) == build.merged_songs_path(spark, scratch)
    few = spark.read.parquet(os.path.join(tiny, "download_stats.parquet")).limit(50).toPandas()
    few.to_parquet(os.path.join(scratch, "download_stats.parquet"))
    after = build.written_feature_store(spark, scratch).count()
    assert after < before
    assert after == build.build_feature_store(build.build_training_table(spark, scratch)).count()


def test_the_model_with_a_known_error_is_chosen_and_one_is_chosen_without_any(spark):
    schema = "algorithm string, rmse double, train_seconds double, model_bytes long"
    some = spark.createDataFrame([("a", None, 1.0, 5), ("b", 3.0, 1.0, 9)], schema)
    assert [r.algorithm for r in modeling.choose_model(some).where("chosen").collect()] == ["b"]
    none = spark.createDataFrame([("a", None, 1.0, 5), ("b", None, 1.0, 4)], schema)
    assert [r.algorithm for r in modeling.choose_model(none).where("chosen").collect()] == ["b"]


def test_a_saved_model_tells_its_kind(spark, scratch):
    rows = spark.createDataFrame([(float(i), i) for i in range(20)], "mean_price double, label int")
    fitted = models.make_pipeline("linear", ["mean_price"], seed=1).fit(rows)
    path = models.save_model(spark, fitted, scratch, "current")
    assert models.algorithm_of(models.load_model(spark, path)) == "linear"

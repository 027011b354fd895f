"""Models: exact least squares, quality, save/reload, split and sampling."""

import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from songcast import schemas
from songcast.functions import names
from songcast.operators import models
from songcast.plans import build, modeling, reports


def test_linear_model_equals_least_squares(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 7)) * [0.1, 0.2, 50, 3, 0.1, 20, 0.4] + [0.5, 0.3, 240, -9, 0.3, 120, 1.1]
    y = x @ [10, -20, 0.5, 4, 30, 0.2, 700] + 15 + rng.normal(size=400)
    rows = [tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in schemas.MODEL_INPUTS) + ", label double")
    model = models.make_pipeline("linear", schemas.MODEL_INPUTS).fit(df)
    lr = model.stages[-1]
    design = np.hstack([x, np.ones((400, 1))])
    solution, *_ = np.linalg.lstsq(design, y, rcond=None)
    np.testing.assert_allclose(list(lr.coefficients) + [lr.intercept], solution, rtol=1e-6)


@pytest.fixture(scope="module")
def mid(data_root):
    return os.path.join(data_root, "sf0.01")


def test_split_is_repeatable_and_disjoint(spark, mid):
    split = modeling.train_test_split(spark, mid)
    again = modeling.train_test_split(spark, mid).repartition(7)
    a = sorted(((r["key"] or ""), r["label"], tuple(r["features"]), r["is_test"]) for r in split.collect())
    b = sorted(((r["key"] or ""), r["label"], tuple(r["features"]), r["is_test"]) for r in again.collect())
    assert a == b
    store = build.written_feature_store(spark, mid).na.drop(subset=schemas.MODEL_INPUTS + ["downloads"])
    assert len(a) == store.count()
    share = sum(1 for r in a if r[3]) / len(a)
    assert 0.0 <= share < 0.03


def test_models_beat_the_label_spread_and_reload_unchanged(spark, mid):
    split = modeling.store_split(spark, mid).cache()
    test = split.filter("is_test")
    std = test.agg(F.stddev_pop("label")).first()[0]
    for algorithm, params in [("linear", {}), ("random_forest", {"num_trees": 10, "max_depth": 5}),
                              ("gbt", {"max_iter": 10, "max_depth": 5})]:
        model = models.make_pipeline(algorithm, schemas.MODEL_INPUTS, **params).fit(split.filter("not is_test"))
        path = models.save_model(spark, model, modeling.models_dir(spark, mid) + "-test", algorithm)
        reloaded = models.load_model(spark, path)
        before = [r["prediction"] for r in models.score(model, test).orderBy("key", "label").collect()]
        after = [r["prediction"] for r in models.score(reloaded, test).orderBy("key", "label").collect()]
        assert before == after
        rmse = models.rmse_row(models.score(reloaded, test)).first()["rmse"]
        assert rmse <= std
        again = models.save_model(spark, model, modeling.models_dir(spark, mid) + "-test", algorithm)
        assert again != path
    split.unpersist()


def test_training_job_then_evaluation_agree(spark, mid):
    trained = modeling.train_linear_model(spark, mid).first()
    name = models.model_name("linear", "feature_store", {"seed": 42})
    path = models.latest_model(spark, modeling.models_dir(spark, mid), name)
    evaluated = modeling.evaluate_saved_model(spark, mid, path).first()
    assert evaluated["algorithm"] == "linear"
    assert evaluated["test_rows"] == trained["test_rows"]
    assert evaluated["rmse"] == pytest.approx(trained["rmse"], rel=1e-12)


def test_missing_model_fails_clearly(spark, scratch):
    with pytest.raises(FileNotFoundError):
        models.load_model(spark, os.path.join(scratch, "nothing"))


def test_sample_is_repeatable(spark, mid):
    a = modeling.experiment_sample(spark, mid, 0.3, 7)
    b = modeling.experiment_sample(spark, mid, 0.3, 7).repartition(5)
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
    total = build.written_training_table(spark, mid).count()
    assert modeling.experiment_sample(spark, mid, 1.0).count() == total


def test_model_comparison_chooses_one(spark, tiny):
    out = modeling.model_comparison(spark, tiny, num_trees=5, forest_depth=3, gbt_iter=3, gbt_depth=3).collect()
    assert sorted(r["algorithm"] for r in out) == ["gbt", "linear", "random_forest"]
    assert sum(r["chosen"] for r in out) == 1
    limited = modeling.choose_model(spark.createDataFrame(out).drop("chosen"), size_limit=0).collect()
    assert sum(r["chosen"] for r in limited) == 0


def test_segmented_models_score_each_row_with_its_own_pattern(spark, mid):
    out = modeling.segmented_models(spark, mid)
    rows = out.collect()
    training = build.written_training_table(spark, mid).filter("mean_price IS NOT NULL AND downloads IS NOT NULL")
    patterns = {r["pattern"] for r in rows}
    assert patterns
    for p in patterns:
        present = [c for c in p.split(",") if c]
        assert set(present) <= set(schemas.FEATURES)
    # Every scored row has a prediction, and the rows of each pattern are
    # exactly the training rows with that set of present features.
    assert all(r["prediction"] is not None for r in rows)
    full = ",".join(schemas.FEATURES)
    n_full = training.na.drop(subset=schemas.FEATURES).count()
    assert sum(1 for r in rows if r["pattern"] == full) == n_full
    # No row is left out: a pattern without training rows is scored by the price-only model.
    assert len(rows) == training.count()
    assert all(r["model_pattern"] in (r["pattern"], "") for r in rows)
    # A linear model on a pattern's own training rows fits them no worse
    # than predicting their mean.
    train_full = [r for r in rows if r["pattern"] == full and not r["is_test"]]
    labels = np.array([r["label"] for r in train_full], dtype=float)
    preds = np.array([r["prediction"] for r in train_full])
    assert np.sqrt(np.mean((labels - preds) ** 2)) <= labels.std() + 1e-9


def test_feature_importances_rank_price_first(spark, mid):
    modeling.train_linear_model(spark, mid)
    name = models.model_name("linear", "feature_store", {"seed": 42})
    path = models.latest_model(spark, modeling.models_dir(spark, mid), name)
    rows = modeling.model_feature_importances(spark, mid, path).collect()
    assert sorted(r["feature"] for r in rows) == sorted(schemas.MODEL_INPUTS)
    assert [r["importance"] for r in rows] == sorted((r["importance"] for r in rows), reverse=True)
    assert [r["rank"] for r in sorted(rows, key=lambda r: r["rank"])] == list(range(1, 8))
    assert min(rows, key=lambda r: r["rank"])["feature"] == "mean_price"


def test_spread_takes_one_pass_over_the_values(spark):
    values = spark.range(1).select(F.sequence(F.lit(1), F.lit(20_000)).cast("array<double>").alias("v"))
    start = time.perf_counter()
    found = values.select(models.spread_of("v")["spread"]).first()[0]
    assert time.perf_counter() - start < 10
    assert found == pytest.approx(np.std(np.arange(1, 20_001)))


SMALL = {"max_iter": 2, "max_depth": 2}


def _saved(spark, tables_dir, scratch, algorithm="linear", **params):
    split = modeling.store_split(spark, tables_dir)
    model = models.make_pipeline(algorithm, schemas.MODEL_INPUTS, **params).fit(split)
    return models.save_model(spark, model, scratch, algorithm)


def test_shuffled_columns_hold_the_same_values(spark):
    df = spark.range(3000).select("id", (F.col("id") * 2).alias("x"))
    rows = modeling.shuffled_columns(df, ["x"]).collect()
    assert sorted(r["shuffled_x"] for r in rows) == sorted(r["x"] for r in rows)
    assert sum(r["shuffled_x"] == r["x"] for r in rows) < 30


def test_first_boosting_rounds_are_a_shorter_fit(spark, tiny):
    split = modeling.store_split(spark, tiny).cache()
    long, short = (
        models.make_pipeline("gbt", schemas.MODEL_INPUTS, max_iter=n, max_depth=3).fit(split) for n in (5, 2)
    )
    expected = [r["prediction"] for r in models.score(short, split).orderBy("key", "label").collect()]
    found = models.boosted_predictions(long, split, [2, 5]).orderBy("key", "label").collect()
    assert [r["prediction_2"] for r in found] == pytest.approx(expected)
    split.unpersist()


def test_tuning_chooses_the_lowest_error_and_saves_a_usable_model(spark, tiny):
    rows = modeling.tune_gbt_model(spark, tiny, iterations=(1, 3), depths=(1, 3)).collect()
    assert {(r["max_iter"], r["max_depth"]) for r in rows} == {(1, 1), (1, 3), (3, 1), (3, 3)}
    assert [r["rmse"] for r in rows if r["chosen"]] == [min(r["rmse"] for r in rows)]
    name = models.model_name("gbt_tuned", "feature_store", {"seed": 42})
    path = models.latest_model(spark, modeling.models_dir(spark, tiny), name)
    assert modeling.predict_downloads(spark, tiny, path).count() > 0


def test_each_training_set_trains_a_model(spark, mid):
    rows = {r["training_set"]: r for r in modeling.training_set_comparison(spark, mid, **SMALL).collect()}
    assert set(rows) == {"inner13", "numeric11", "named15", "keyed9"}
    assert len({r["test_rows"] for r in rows.values()}) == 1
    split = modeling.store_split(spark, mid)
    assert 0 < rows["keyed9"]["train_rows"] <= split.where("not is_test").count()
    assert all(r["rmse"] > 0 for r in rows.values())
    with pytest.raises(ValueError, match="unknown training set"):
        modeling.training_set_comparison(spark, mid, ("other",))


def test_forecast_covers_exactly_the_unsold_songs(spark, tiny, scratch):
    rows = modeling.unsold_song_forecast(spark, tiny, _saved(spark, tiny, scratch), f"{scratch}/out").collect()

    def keyed(df):
        return df.select("*", names.strict("artist_name").alias("a"), names.strict("title").alias("t")).collect()

    sold = {(r["a"], r["t"]) for r in keyed(build.valid_downloads(spark, tiny)) if r["a"] and r["t"]}
    unsold = [r["track_id"] for r in keyed(build.written_merged_songs(spark, tiny)) if (r["a"], r["t"]) not in sold]
    assert sorted(r["track_id"] for r in rows) == sorted(unsold)
    assert all(r["prediction"] is not None for r in rows)


def test_served_predictions_are_written_and_replaced(spark, tiny, scratch):
    path, out = _saved(spark, tiny, scratch), f"{scratch}/out"
    modeling.predict_downloads(spark, tiny, path, out)
    rows = modeling.predict_downloads(spark, tiny, path, out).collect()
    lines = [float(r["value"]) for r in spark.read.text(out).collect()]
    assert sorted(lines) == sorted(r["prediction"] for r in rows)
    report = modeling.prediction_rmse(spark, tiny, path).first()
    assert report["rows_all"] == len(rows) and report["rows_matched"] == sum(r["matched"] for r in rows)
    assert report["rmse_all"] >= 0 and report["rmse_matched"] >= 0


def test_ablation_leaves_each_candidate_out_once(spark, mid):
    rows = modeling.feature_ablation(spark, mid, num_trees=2, max_depth=2).collect()
    assert sorted(r["left_out"] for r in rows) == sorted(["none", *schemas.CANDIDATES])
    assert {r["features_used"] for r in rows if r["left_out"] != "none"} == {8}
    assert all(r["rmse"] > 0 for r in rows)


def test_preset_parameters_reach_the_model():
    stage = models.make_pipeline("gbt", schemas.MODEL_INPUTS, **models.GBT_PRESET).getStages()[-1]
    assert (stage.getMaxIter(), stage.getMaxDepth(), stage.getStepSize(), stage.getMaxBins()) == (20, 15, 0.1, 32)


def test_sampled_correlations_are_close(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.1")
    sampled = {r["feature"]: r["r"] for r in modeling.sampled_feature_correlations(spark, tables_dir).collect()}
    whole = {r["feature"]: r["r"] for r in reports.feature_correlations(spark, tables_dir).collect()}
    assert all(abs(r - whole[name]) <= 0.05 for name, r in sampled.items())

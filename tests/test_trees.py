"""Trees that are grown partly across tasks and partly in one."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from songcast.operators import models, trees

INPUTS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def examples(spark):
    numbers = [(F.abs(F.xxhash64("id", F.lit(i))) % 997 / 10).alias(c) for i, c in enumerate(INPUTS)]
    df = spark.range(0, 3000, 1, 4).select(*numbers)
    return df.withColumn("label", F.floor(F.col("a") * 3 + F.when(F.col("b") > 40, F.col("c") * 5).otherwise(0))).cache()


def predicted(model, df):
    return [r["prediction"] for r in models.score(model, df).orderBy(*INPUTS).collect()]


def test_a_tree_is_the_same_however_few_rows_a_task_gathers(examples, monkeypatch):
    pipeline = models.make_pipeline("gbt", INPUTS, max_iter=1, max_depth=6)
    whole = predicted(pipeline.fit(examples), examples)
    monkeypatch.setattr(trees, "GATHERED_ROWS", (100, 100))
    assert predicted(pipeline.fit(examples), examples) == pytest.approx(whole)


@pytest.mark.parametrize("algorithm, settings", [("random_forest", {"num_trees": 20}), ("gbt", {"max_iter": 20})])
def test_trees_learn_from_rows_gathered_in_many_tasks(examples, monkeypatch, algorithm, settings):
    monkeypatch.setattr(trees, "GATHERED_ROWS", (500, 500))
    model = models.make_pipeline(algorithm, INPUTS, max_depth=8, **settings).fit(examples)
    labels = [r["label"] for r in examples.orderBy(*INPUTS).collect()]
    assert np.std(np.subtract(predicted(model, examples), labels)) < 0.3 * np.std(labels)


def test_deep_forests_need_few_jobs_and_little_memory(spark, examples):
    spark.sparkContext.setJobGroup("deep forest", "fit")
    try:
        model = models.make_pipeline("random_forest", INPUTS, num_trees=10, max_depth=15).fit(examples)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("deep forest")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(jobs) < 15
    assert all(tree.nbytes < 16 * len(tree) for tree in model.stages[-1].trees)


def test_constant_features_and_labels_give_one_leaf(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 7)] * 5, "a double, b double, c double, label int")
    model = models.make_pipeline("random_forest", INPUTS, num_trees=3).fit(df)
    assert set(predicted(model, df)) == {7.0}


def test_small_partitions_do_not_multiply_the_tasks_of_a_fit(spark, examples):
    many = spark.createDataFrame(examples.toPandas()).repartition(64).cache()
    many.count()
    spark.sparkContext.setJobGroup("small partitions", "fit")
    try:
        models.make_pipeline("gbt", INPUTS, max_iter=10, max_depth=4).fit(many)
        tracker = spark.sparkContext.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("small partitions"))
        stages = filter(None, (tracker.getStageInfo(i) for job in jobs for i in job.stageIds))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        many.unpersist()
    assert sum(stage.numTasks >= 64 for stage in stages) < 5

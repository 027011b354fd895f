"""Regression models of downloads: assembling, splitting, fitting, saving,
loading and scoring.

Models are `pyspark.ml` pipelines whose first stage assembles the named
input columns into a vector, so a saved model carries its own feature
order and can score any DataFrame holding those columns. Linear models are
fitted by MLlib, trees by `songcast.operators.trees`; this module never collects rows.
"""

from __future__ import annotations

import time

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from songcast.operators.trees import BoostedTrees, Forest

ALGORITHMS = ("linear", "random_forest", "gbt")

VECTOR_COL = "feature_vector"

# Settings of the boosted-trees model shipped for serving.
GBT_PRESET = {
    "max_iter": 20,
    "max_depth": 15,
    "step_size": 0.1,
    "max_bins": 32,
    "subsampling_rate": 1.0,
    "min_instances_per_node": 1,
    "min_info_gain": 0.0,
}

# Hash buckets used for repeatable row draws.
_BUCKETS = 1_000_000


def row_draw(cols: list[str], seed: int) -> Column:
    """A number in [0, 1) fixed by the row's values and `seed` alone, so a
    draw is the same in any partitioning, rerun or cluster."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(_BUCKETS)) / F.lit(float(_BUCKETS))


def assemble_features(df: DataFrame, cols: list[str], output: str = "features") -> DataFrame:
    """The named columns as one array<double> column, in the given order."""
    return df.withColumn(output, F.array(*[F.col(c).cast("double") for c in cols]))


def select_label_features(df: DataFrame, cols: list[str], label: str = "downloads", keep=()) -> DataFrame:
    """(`label`, `features`) from a label column and named inputs in order,
    plus any columns in `keep`."""
    return df.select(
        F.col(label).alias("label"),
        F.array(*[F.col(c).cast("double") for c in cols]).alias("features"),
        *keep,
    )


def make_pipeline(algorithm: str, input_cols: list[str], seed: int = 42, **params) -> Pipeline:
    """Assembler plus regressor for `algorithm` (linear, random_forest, gbt).

    linear: least squares with an intercept and no regularisation, solved
    exactly (normal equations). random_forest: `num_trees`, `max_depth`,
    one third of the features per split. gbt: `max_iter`, `max_depth`,
    `step_size` and the other tree settings of `GBT_PRESET`.
    """
    assembler = VectorAssembler(inputCols=list(input_cols), outputCol=VECTOR_COL, handleInvalid="error")
    common = {"featuresCol": VECTOR_COL, "labelCol": "label", "predictionCol": "prediction"}
    if algorithm == "linear":
        reg = LinearRegression(regParam=0.0, elasticNetParam=0.0, fitIntercept=True, solver="normal", **common)
    elif algorithm == "random_forest":
        reg = Forest(
            numTrees=params.get("num_trees", 100),
            maxDepth=params.get("max_depth", 15),
            featureSubsetStrategy="onethird",
            impurity="variance",
            seed=seed,
            **common,
        )
    elif algorithm == "gbt":
        reg = BoostedTrees(
            maxIter=params.get("max_iter", 10),
            maxDepth=params.get("max_depth", 10),
            stepSize=params.get("step_size", 0.1),
            lossType="squared",
            impurity="variance",
            maxBins=params.get("max_bins", 32),
            subsamplingRate=params.get("subsampling_rate", 1.0),
            minInstancesPerNode=params.get("min_instances_per_node", 1),
            minInfoGain=params.get("min_info_gain", 0.0),
            seed=seed,
            **common,
        )
    else:
        raise ValueError(f"unknown algorithm {algorithm!r}; expected one of {ALGORITHMS}")
    return Pipeline(stages=[assembler, reg])


def require_rows(train: DataFrame) -> None:
    """Fail clearly when there is nothing to fit on (MLlib would fail with
    an internal error); the check reads at most one row."""
    if train.isEmpty():
        raise ValueError("no complete training rows to fit a model on")


def fit_timed(pipeline: Pipeline, train: DataFrame) -> tuple[PipelineModel, float]:
    """Fit and return the model with its wall-clock fit time in seconds."""
    require_rows(train)
    start = time.perf_counter()
    model = pipeline.fit(train)
    return model, time.perf_counter() - start


def model_name(algorithm: str, dataset: str, params: dict) -> str:
    """`<algorithm>__<dataset>__<k><v>_...`: the saved model's folder name."""
    parts = [f"{k}{v}" for k, v in sorted(params.items())]
    return "__".join([algorithm, dataset, "_".join(parts) or "default"])


def has_model(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path.rstrip("/") + "/metadata")
        return True
    except AnalysisException:
        return False


def save_model(spark: SparkSession, model: PipelineModel, directory: str, name: str) -> str:
    """Save under `directory/name`, never overwriting: a taken name gets a
    `__runN` suffix. Returns the path written."""
    path = f"{directory.rstrip('/')}/{name}"
    run = 1
    while has_model(spark, path):
        run += 1
        path = f"{directory.rstrip('/')}/{name}__run{run}"
    model.write().save(path)
    return path


def latest_model(spark: SparkSession, directory: str, name: str) -> str | None:
    """Path of the most recent save of `name` under `directory`, if any."""
    base = f"{directory.rstrip('/')}/{name}"
    if not has_model(spark, base):
        return None
    run, path = 2, base
    while has_model(spark, f"{base}__run{run}"):
        path = f"{base}__run{run}"
        run += 1
    return path


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved pipeline model; a clear error when there is none."""
    if not has_model(spark, path):
        raise FileNotFoundError(f"no saved model at {path!r}")
    return PipelineModel.load(path)


KINDS = {
    "LinearRegressionModel": "linear",
    "ForestModel": "random_forest",
    "BoostedTreesModel": "gbt",
}


def algorithm_of(model: PipelineModel) -> str:
    """The kind of regression that a fitted pipeline ends with."""
    return KINDS[type(model.stages[-1]).__name__]


def model_bytes(spark: SparkSession, path: str) -> DataFrame:
    """Total size in bytes of the files of a saved model (one-row frame);
    file contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.agg(F.sum("length").cast("bigint").alias("model_bytes"))


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Append `prediction` (not rounded, not clamped)."""
    return model.transform(df).drop(VECTOR_COL)


def rmse_row(scored: DataFrame, label: str = "label") -> DataFrame:
    """(rows, rmse) of a scored frame; rmse null when it has no rows."""
    err = F.col(label).cast("double") - F.col("prediction")
    return scored.agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err * err)).alias("rmse"))


def tree_predictions(model: PipelineModel, df: DataFrame, output: str = "tree_predictions") -> DataFrame:
    """Append each tree's prediction of a forest pipeline as an array."""
    if algorithm_of(model) != "random_forest":  # boosted trees predict corrections, not downloads
        raise ValueError("tree predictions need a random forest")
    return _each_tree(model, df, output)


def _each_tree(model: PipelineModel, df: DataFrame, output: str) -> DataFrame:
    return model.stages[-1].each_tree(model.stages[0].transform(df), output).drop(VECTOR_COL)


def boosted_predictions(model: PipelineModel, df: DataFrame, iterations: list[int]) -> DataFrame:
    """Append `prediction_<n>` for each n of `iterations`: what boosted trees
    predict after n rounds. Boosting only adds trees, so the first n are the model
    that a fit of n rounds gives."""
    weights = model.stages[-1].treeWeights
    trees = _each_tree(model, df, "_trees")
    sums = {
        f"prediction_{n}": sum((F.col("_trees")[i] * float(w) for i, w in enumerate(weights[:n])), F.lit(0.0))
        for n in iterations
    }
    return trees.withColumns(sums).drop("_trees")


def spread_of(values: str, lower: float = 0.1, upper: float = 0.9) -> dict[str, Column]:
    """Mean, nearest-rank lower and upper quantiles, and standard deviation
    of an array<double> column, as built-in array expressions."""
    n = F.size(values)
    ordered = F.array_sort(values)
    mean = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x) / n

    def rank(q):
        return F.greatest(F.lit(1), F.ceil(F.lit(float(q)) * n).cast("int"))

    # The sum carries the mean along: named inside the lambda, it would be computed for every element.
    squares = F.aggregate(
        values,
        F.struct(mean.alias("mean"), F.lit(0.0).alias("sum")),
        lambda acc, x: F.struct(acc["mean"].alias("mean"), (acc["sum"] + F.pow(x - acc["mean"], 2)).alias("sum")),
        lambda acc: acc["sum"],
    )
    return {
        "mean": mean,
        "lower": F.element_at(ordered, rank(lower)),
        "upper": F.element_at(ordered, rank(upper)),
        "spread": F.sqrt(squares / n),
    }

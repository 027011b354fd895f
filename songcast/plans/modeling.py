"""Model jobs: the repeatable train/test split, the three regressors, the
serving model, evaluation, prediction and model experiments.

The split is drawn from a hash of each row's values and a seed, so it is
the same on every run, partitioning and cluster, and one persisted split
feeds every fit of a job. Models are saved under the shared work folder,
never overwriting an earlier save, and are always reloaded from disk
before scoring, so the reported error is that of the saved model.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from songcast import schemas, workspace
from songcast.functions import names
from songcast.operators import cleaning, linking, models, profiling, ranges
from songcast.plans import build, serving
from songcast.sources import tables, text, written

TEST_FRACTION = 0.01


# ------------------------------------------------------------------ split

def split_frame(df: DataFrame, seed: int = 42, test_fraction: float = TEST_FRACTION, key_cols=None) -> DataFrame:
    """Add `is_test`, drawn from the row's values (or `key_cols`) and `seed`."""
    cols = list(key_cols) if key_cols else df.columns
    return df.withColumn("is_test", models.row_draw(cols, seed) < F.lit(test_fraction))


def store_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Complete feature-store rows with `label`, the seven named inputs and
    `is_test`."""
    store = build.written_feature_store(spark, tables_dir)
    complete = cleaning.drop_incomplete_rows(store, schemas.MODEL_INPUTS + ["downloads"])
    labelled = complete.withColumn("label", F.col("downloads"))
    return split_frame(labelled, seed, key_cols=["key"] + schemas.MODEL_INPUTS + ["downloads"])


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """The store's complete rows, each once, with `label`, the feature
    array and whether it is a test row (about 1%)."""
    split = store_split(spark, tables_dir, seed)
    return models.assemble_features(split, schemas.MODEL_INPUTS).select("key", "label", "features", "is_test")


# --------------------------------------------------------------- training

def prepared(df: DataFrame) -> DataFrame:
    """Persist model input for the repeated passes of a fit (memory, then
    disk), keeping its partitioning. Concurrent fits share the cores as they are."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def spread(df: DataFrame) -> DataFrame:
    """`prepared`, with the rows dealt evenly over all cores for fits that run
    one at a time. Rows go by their values and in a set order, so a fit with
    the same seed and number of cores sees the same partitions on every run."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return prepared(df.repartition(cores, *df.columns).sortWithinPartitions(*df.columns))


def models_dir(spark: SparkSession, tables_dir: str) -> str:
    return workspace.work_dir(spark, tables_dir, "models")


def _fit_save_evaluate(
    spark: SparkSession,
    tables_dir: str,
    split: DataFrame,
    algorithm: str,
    label: str,
    params: dict,
    seed: int,
    inputs=None,
    dataset: str = "feature_store",
    test: DataFrame | None = None,
) -> dict:
    inputs = list(inputs or schemas.MODEL_INPUTS)
    train = split.filter(~F.col("is_test"))
    test = split.filter(F.col("is_test")) if test is None else test
    pipeline = models.make_pipeline(algorithm, inputs, seed=seed, **params)
    model, seconds = models.fit_timed(pipeline, train)
    name = models.model_name(label, dataset, {**params, "seed": seed})
    path = models.save_model(spark, model, models_dir(spark, tables_dir), name)
    reloaded = models.load_model(spark, path)
    return {"path": path, "seconds": seconds, "scored_test": models.score(reloaded, test), "train": train}


def _training_report(algorithm: str, result: dict) -> DataFrame:
    train_rows = result["train"].agg(F.count(F.lit(1)).alias("train_rows"))
    test = models.rmse_row(result["scored_test"]).withColumnRenamed("rows", "test_rows")
    return train_rows.crossJoin(test).select(
        F.lit(algorithm).alias("algorithm"), "train_rows", "test_rows", "rmse"
    )


def train_model(
    spark: SparkSession, tables_dir: str, algorithm: str, label: str | None = None, seed: int = 42, **params
) -> DataFrame:
    """Fit `algorithm` on the training side of the store split, save it,
    reload it, score the test side and report (algorithm, train_rows,
    test_rows, rmse)."""
    label = label or algorithm
    raw = store_split(spark, tables_dir, seed)
    split = spread(raw)
    try:
        # Test rows are scored as `evaluate_saved_model` scores them, so a
        # later evaluation of the saved model reports the same figures.
        test = raw.filter(F.col("is_test"))
        result = _fit_save_evaluate(spark, tables_dir, split, algorithm, label, params, seed, test=test)
        return _materialise(spark, _training_report(label, result))
    finally:
        split.unpersist()


def _materialise(spark: SparkSession, small: DataFrame) -> DataFrame:
    """Compute a small report now (it is a handful of rows) so the caller's
    result no longer depends on persisted inputs that are released."""
    return spark.createDataFrame(small.collect(), small.schema)


def train_from_file(
    spark: SparkSession,
    tables_dir: str,
    path: str,
    layout: str = "named15",
    algorithm: str = "gbt",
    seed: int = 42,
    **params,
) -> DataFrame:
    """Fit `algorithm` on a training file with a header line, whose names do not matter:
    columns are taken by position in `layout`. Saves the model among those of `tables_dir`
    for `predict_downloads`; reports (layout, algorithm, train_rows, test_rows, rmse).

    An unknown layout, or a file with another number of columns, is a ValueError.
    """
    rows = cleaning.apply_layout(written.scan_training_text(spark, path), layout)
    _, order = schemas.LAYOUTS[layout]
    examples = build.to_examples(rows, layout)
    named = examples.select("label", *[F.col("features")[i].alias(c) for i, c in enumerate(order)])
    # Equal examples of different rows each count, so they are all on one side of the split.
    split = spread(split_frame(named, seed))
    try:
        result = _fit_save_evaluate(spark, tables_dir, split, algorithm, algorithm, params, seed, order, dataset=f"file_{layout}")
        report = _training_report(algorithm, result)
        return _materialise(spark, report.select(F.lit(layout).alias("layout"), *report.columns))
    finally:
        split.unpersist()


def train_linear_model(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Unregularised least squares on the seven inputs; hold-out error."""
    return train_model(spark, tables_dir, "linear", seed=seed)


def train_random_forest_model(
    spark: SparkSession, tables_dir: str, num_trees: int = 100, max_depth: int = 15, seed: int = 42
) -> DataFrame:
    """Regression forest on the seven inputs; hold-out error."""
    return train_model(spark, tables_dir, "random_forest", seed=seed, num_trees=num_trees, max_depth=max_depth)


def train_gbt_model(
    spark: SparkSession, tables_dir: str, max_iter: int = 10, max_depth: int = 10, seed: int = 42
) -> DataFrame:
    """Gradient-boosted trees on the seven inputs; hold-out error."""
    return train_model(spark, tables_dir, "gbt", seed=seed, max_iter=max_iter, max_depth=max_depth, step_size=0.1)


PRESET_LABEL = "gbt_preset"


def train_gbt_preset_model(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """The serving model's boosted-trees settings; hold-out error."""
    return train_model(spark, tables_dir, "gbt", label=PRESET_LABEL, seed=seed, **models.GBT_PRESET)


def preset_model_path(spark: SparkSession, tables_dir: str, seed: int = 42) -> str:
    """Latest saved serving model, trained first when none exists."""
    name = models.model_name(PRESET_LABEL, "feature_store", {**models.GBT_PRESET, "seed": seed})
    with workspace.exclusive(f"{models_dir(spark, tables_dir)}/{name}"):
        path = models.latest_model(spark, models_dir(spark, tables_dir), name)
        if path is None:
            train_gbt_preset_model(spark, tables_dir, seed)
            path = models.latest_model(spark, models_dir(spark, tables_dir), name)
    return path


def evaluate_saved_model(spark: SparkSession, tables_dir: str, model_path: str | None = None, seed: int = 42) -> DataFrame:
    """Load a saved model and report its error on the current test split,
    without fitting. Defaults to the serving model."""
    path = model_path or preset_model_path(spark, tables_dir, seed)
    model = models.load_model(spark, path)
    test = store_split(spark, tables_dir, seed).filter(F.col("is_test"))
    report = models.rmse_row(models.score(model, test)).withColumnRenamed("rows", "test_rows")
    return report.select(F.lit(models.algorithm_of(model)).alias("algorithm"), "test_rows", "rmse")


# ---------------------------------------------------------------- serving

def predictions(model, prediction_examples: DataFrame, unknown: str = "defaults") -> DataFrame:
    """Score labelled request examples. `unknown="zero"` predicts 0.0 for
    requests with no store row instead of scoring the default features."""
    named = prediction_examples.select(
        "query_id", "key", "matched", "label",
        *[F.col("features")[i].alias(c) for i, c in enumerate(schemas.MODEL_INPUTS)],
    )
    scored = models.score(model, named)
    if unknown == "zero":
        scored = scored.withColumn("prediction", F.when(F.col("matched"), F.col("prediction")).otherwise(F.lit(0.0)))
    elif unknown != "defaults":
        raise ValueError(f"unknown must be 'defaults' or 'zero', not {unknown!r}")
    return scored.select("query_id", "key", "matched", "label", "prediction")


def predict_downloads(
    spark: SparkSession,
    tables_dir: str,
    model_path: str | None = None,
    out_path: str | None = None,
    unknown: str = "defaults",
) -> DataFrame:
    """Serving job: score every request with the saved model, write the
    predictions as one headerless CSV column (replacing the folder) and
    return (query_id, key, matched, prediction) as written."""
    path = model_path or preset_model_path(spark, tables_dir)
    model = models.load_model(spark, path)
    scored = predictions(model, serving.prediction_examples(spark, tables_dir), unknown)
    out = out_path or workspace.work_dir(spark, tables_dir, "predictions" if unknown == "defaults" else "predictions_zero_unknown")
    # The keyed rows (with their labels) are written beside the bare column,
    # so the returned frame and the error report are read from storage
    # rather than recomputed.
    written.write_csv(scored, out + "_keyed", header=True)
    keyed_back = written.read_csv(spark, out + "_keyed", scored.schema, header=True)
    written.write_predictions(keyed_back, out)
    written.write_csv(rmse_report(keyed_back), out + "_rmse", header=True, single_file=True)
    return keyed_back.select("query_id", "key", "matched", "prediction")


def rmse_report(scored: DataFrame) -> DataFrame:
    """One row: rows and rmse over all requests and over matched ones."""
    err = F.col("label").cast("double") - F.col("prediction")
    sq = err * err
    return scored.agg(
        F.count(F.lit(1)).alias("rows_all"),
        F.sqrt(F.avg(sq)).alias("rmse_all"),
        F.count_if(F.col("matched")).alias("rows_matched"),
        F.sqrt(F.avg(F.when(F.col("matched"), sq))).alias("rmse_matched"),
    )


def predict_downloads_zero_unknown(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """As `predict_downloads`, predicting 0.0 for requests absent from the store."""
    return predict_downloads(spark, tables_dir, model_path, unknown="zero")


def prediction_rmse(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Error of served predictions over all requests and matched ones."""
    path = model_path or preset_model_path(spark, tables_dir)
    scored = predictions(models.load_model(spark, path), serving.prediction_examples(spark, tables_dir))
    return rmse_report(scored)


def predict_requests(
    spark: SparkSession,
    requests_path: str,
    store_path: str,
    model_path: str,
    out_path: str,
    mode: str = "strict",
) -> DataFrame:
    """Score a file of `artist;title` request lines against a written feature
    store, all named by path.

    The names in a request are normalised in `mode` for the key. The predictions
    are written as one headerless column, replacing earlier output. Returns
    (artist_name, title, key, matched, prediction), one row per request and
    matching store row, or one unmatched row.
    """
    model = models.load_model(spark, model_path)
    store = written.open_store(spark, store_path)
    lines = text.scan_requests(spark, requests_path).withColumn("query_id", F.monotonically_increasing_id())
    requests = cleaning.parse_query_lines(lines, mode)
    found = linking.lookup_features(requests, store)
    scored = models.score(model, cleaning.fill_feature_defaults(found))
    columns = ["artist_name", "title", "key", "matched", "prediction"]
    # Written beside the bare column and read back, so nothing is scored twice.
    scored.select(columns).write.mode("overwrite").parquet(out_path.rstrip("/") + "_keyed")
    kept = spark.read.parquet(out_path.rstrip("/") + "_keyed")
    written.write_predictions(kept, out_path)
    return kept


def unsold_song_forecast(
    spark: SparkSession, tables_dir: str, model_path: str | None = None, out_path: str | None = None
) -> DataFrame:
    """Predicted downloads of the merged songs that no valid sale names, from
    their own repaired features and the default price; written with a header."""
    model = models.load_model(spark, model_path or preset_model_path(spark, tables_dir))
    keys = {"_artist": names.strict("artist_name"), "_title": names.strict("title")}
    sold = cleaning.filter_valid_downloads(tables.download_stats(spark, tables_dir)).withColumns(keys).select(*keys)
    songs = build.written_merged_songs(spark, tables_dir).withColumns(keys)
    unsold = cleaning.impute_from_artist_averages(songs.join(sold, list(keys), "left_anti"))
    priced = unsold.withColumn("mean_price", F.lit(schemas.SERVING_DEFAULTS["mean_price"]))
    scored = models.score(model, cleaning.fill_feature_defaults(priced))
    result = scored.select("track_id", "song_id", "artist_name", "title", "prediction")
    path = out_path or workspace.work_dir(spark, tables_dir, "unsold_song_forecast")
    written.write_csv(result, path, header=True)
    return written.read_csv(spark, path, result.schema, header=True)


def calibrated_download_ranges(
    spark: SparkSession, tables_dir: str, share: float = 0.9, seed: int = 42, **params
) -> DataFrame:
    """Predictions with ranges that hold for `share` of unseen sales, shown on rows that
    neither the fit nor the calibration has seen (a fifth of all keys).

    The ranges are saved beside the model (`<model>_ranges`), for `predict_ranges`.
    """
    rows = train_test_split(spark, tables_dir, seed).select(
        "key", "label", *[F.col("features")[i].alias(c) for i, c in enumerate(schemas.MODEL_INPUTS)]
    )
    part = models.row_draw(["key"], seed)  # hashing skips null, so it is one key
    rows = workspace.kept(rows.withColumn("part", F.when(part < 0.2, "unseen").when(part < 0.45, "calibration").otherwise("fit")))
    train = spread(rows.where("part = 'fit'").select("label", *schemas.MODEL_INPUTS))
    try:
        settings = {"max_iter": 10, "max_depth": 10, "step_size": 0.1, **params}
        model, _ = models.fit_timed(models.make_pipeline("gbt", schemas.MODEL_INPUTS, seed=seed, **settings), train)
    finally:
        train.unpersist()
    name = models.model_name("gbt_ranges", "feature_store", {**params, "share": share, "seed": seed})
    path = models.save_model(spark, model, models_dir(spark, tables_dir), name)
    seen = workspace.kept(models.score(models.load_model(spark, path), rows.where("part = 'calibration'")))
    ranges.calibrate(seen, share).coalesce(1).write.parquet(path + "_ranges")
    return predict_ranges(spark, path, rows.where("part = 'unseen'")).select("key", "label", "prediction", "lower", "upper")


def predict_ranges(spark: SparkSession, model_path: str, rows: DataFrame) -> DataFrame:
    """`rows` with `prediction`, `lower` and `upper` of a model saved with its ranges."""
    calibration = spark.read.schema(ranges.CALIBRATION).parquet(model_path + "_ranges")
    return models.score(models.load_model(spark, model_path), rows).withColumns(ranges.range_columns(calibration))


def price_curve(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The downloads to expect at each price of `sales` (`mean_price`, `downloads`), as the
    best curve by least squares that only rises or only falls; and a report with its
    `direction` and `rmse` over all sales.

    Sales of one price are added up first, so the fit works on distinct prices.
    """
    spark = sales.sparkSession
    prices = workspace.kept(sales.groupBy("mean_price").agg(
        F.count("*").alias("sales"), F.avg("downloads").alias("mean"), F.var_pop("downloads").alias("variance")
    ))
    if prices.isEmpty():
        empty = spark.createDataFrame([], "mean_price double, sales bigint, expected_downloads double")
        return empty, spark.createDataFrame([], "direction string, rmse double")
    fits = {}
    for direction in ("rising", "falling"):
        curve = IsotonicRegression(
            isotonic=direction == "rising", featuresCol="mean_price", labelCol="mean", weightCol="sales",
            predictionCol="expected_downloads",
        ).fit(prices.withColumn("sales", F.col("sales").cast("double")))
        fitted = curve.transform(prices)
        error = F.pow(F.col("expected_downloads") - F.col("mean"), 2)
        fits[direction] = fitted, fitted.agg(F.sum(F.col("sales") * error), F.sum(F.col("sales") * F.col("variance")), F.sum("sales")).first()
    best = "falling" if fits["falling"][1][0] < fits["rising"][1][0] else "rising"
    fitted, (between, within, n) = fits[best]
    report = spark.createDataFrame([(best, ((between + within) / n) ** 0.5)], "direction string, rmse double")
    return fitted.select("mean_price", "sales", "expected_downloads"), report


def download_price_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloads to expect at each price. Its direction and error are written beside the
    other reports of the tables (`download_price_curve`)."""
    curve, report = price_curve(build.valid_downloads(spark, tables_dir))
    written.write_csv(report, workspace.work_dir(spark, tables_dir, "download_price_curve"), header=True, single_file=True)
    return curve


def serving_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each model input, how far the served values' distribution lies from the
    training rows': 0 for equal ones, 1 for values that do not overlap."""

    def inputs(examples: DataFrame) -> DataFrame:
        return workspace.kept(examples.select(*[F.col("features")[i].alias(c) for i, c in enumerate(schemas.MODEL_INPUTS)]))

    shifts = profiling.distribution_shift(
        inputs(train_test_split(spark, tables_dir)), inputs(serving.prediction_examples(spark, tables_dir)), schemas.MODEL_INPUTS
    )
    return shifts.select("feature", F.col("one_rows").alias("training_rows"), F.col("other_rows").alias("served_rows"),
                         F.col("shift").alias("drift"))


# ------------------------------------------------------------ experiments

# The training sets a model can be fitted on, by the layout of their written file.
TRAINING_SETS = {
    "inner13": build.training_examples_inner13,
    "numeric11": build.training_examples_numeric11,
    "named15": build.training_examples,
    "keyed9": train_test_split,
}


def set_examples(spark: SparkSession, tables_dir: str, training_set: str) -> DataFrame:
    """The examples of one training set as `label` and the seven named inputs."""
    if training_set not in TRAINING_SETS:
        raise ValueError(f"unknown training set {training_set!r}; expected one of {sorted(TRAINING_SETS)}")
    examples = TRAINING_SETS[training_set](spark, tables_dir)
    _, order = schemas.LAYOUTS[training_set]
    return examples.select("label", *[F.col("features")[i].alias(c) for i, c in enumerate(order)])


def training_set_comparison(
    spark: SparkSession,
    tables_dir: str,
    training_sets: tuple[str, ...] = tuple(TRAINING_SETS),
    algorithm: str = "gbt",
    seed: int = 42,
    **params,
) -> DataFrame:
    """Fit the same model on each training set and report its error on the test
    rows of the store. Examples equal to a test row are left out of the fit. Name
    one set to train on it alone; every model is saved under its set's name."""
    examples = {name: set_examples(spark, tables_dir, name) for name in training_sets}
    test = prepared(store_split(spark, tables_dir, seed).where("is_test").select("label", *schemas.MODEL_INPUTS))

    def run(name: str) -> tuple:
        train = prepared(examples[name].join(test, test.columns, "left_anti"))
        try:
            train_rows, test_rows, rmse = train.count(), test.count(), None
            if train_rows:
                _, inputs = schemas.LAYOUTS[name]
                model = models.make_pipeline(algorithm, inputs, seed=seed, **params).fit(train)
                label = models.model_name(algorithm, name, {**params, "seed": seed})
                path = models.save_model(spark, model, models_dir(spark, tables_dir), label)
                rmse = models.rmse_row(models.score(models.load_model(spark, path), test)).first()["rmse"]
            return name, train_rows, test_rows, rmse
        finally:
            train.unpersist()

    try:
        with ThreadPoolExecutor(max_workers=len(TRAINING_SETS)) as pool:
            rows = list(pool.map(run, training_sets))
    finally:
        test.unpersist()
    return spark.createDataFrame(rows, "training_set string, train_rows bigint, test_rows bigint, rmse double")


FOLDS = 3


def tune_gbt_model(
    spark: SparkSession,
    tables_dir: str,
    iterations: tuple[int, ...] = (10, 20),
    depths: tuple[int, ...] = (10, 15),
    seed: int = 42,
) -> DataFrame:
    """Cross-validated error of boosted trees for each number and depth of trees;
    the best setting is fitted on all rows and saved as `gbt_tuned`.

    All rows of a key share a fold. One fit per depth and fold serves every number
    of trees, as a shorter run of boosting is the start of a longer one.
    """
    store = build.written_feature_store(spark, tables_dir)
    complete = cleaning.drop_incomplete_rows(store, schemas.MODEL_INPUTS + ["downloads"])
    fold = F.pmod(F.xxhash64(F.lit(int(seed)), "key"), F.lit(FOLDS))
    rows = prepared(complete.select(F.col("downloads").alias("label"), *schemas.MODEL_INPUTS, fold.alias("fold")))

    def pipeline(max_iter: int, max_depth: int):
        return models.make_pipeline("gbt", schemas.MODEL_INPUTS, seed=seed, max_iter=max_iter, max_depth=max_depth)

    def squared_errors(task: tuple[int, int]) -> list[float]:
        depth, held_out = task
        model = pipeline(max(iterations), depth).fit(rows.where(F.col("fold") != held_out))
        scored = models.boosted_predictions(model, rows.where(F.col("fold") == held_out), list(iterations))
        errors = [F.sum(F.pow(F.col("label") - F.col(f"prediction_{n}"), 2)) for n in iterations]
        return list(scored.agg(*errors).first())

    try:
        sizes = {r["fold"]: r["count"] for r in rows.groupBy("fold").count().collect()}
        total = sum(sizes.values())
        tasks = [(depth, f) for depth in depths for f in sizes] if len(sizes) > 1 else []
        with ThreadPoolExecutor(max_workers=len(depths) * FOLDS) as pool:
            errors = dict(zip(tasks, pool.map(squared_errors, tasks)))
        report = []
        for i, n in enumerate(iterations):
            for depth in depths:
                rmse = (sum(errors[depth, f][i] for f in sizes) / total) ** 0.5 if errors else None
                report.append((n, depth, total, rmse))
        best = min(report, key=lambda r: (r[3] is None, r[3] or 0.0, r[0], r[1]))
        if total:
            name = models.model_name("gbt_tuned", "feature_store", {"seed": seed})
            models.save_model(spark, pipeline(best[0], best[1]).fit(rows), models_dir(spark, tables_dir), name)
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        [(*r, r is best) for r in report],
        "max_iter int, max_depth int, scored_rows bigint, rmse double, chosen boolean",
    )


def model_comparison(
    spark: SparkSession,
    tables_dir: str,
    size_limit: int | None = None,
    num_trees: int = 100,
    forest_depth: int = 15,
    gbt_iter: int = 10,
    gbt_depth: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Fit the three kinds on one persisted split; report error, fit time
    and saved size, and choose the lowest error within `size_limit` bytes
    (ties: smaller model, then name)."""
    split = spread(store_split(spark, tables_dir, seed))
    try:
        split.count()  # fills the cache, so that no fit's time includes it
        specs = [
            ("linear", {}),
            ("random_forest", {"num_trees": num_trees, "max_depth": forest_depth}),
            ("gbt", {"max_iter": gbt_iter, "max_depth": gbt_depth, "step_size": 0.1}),
        ]
        rows = []
        for algorithm, params in specs:
            res = _fit_save_evaluate(spark, tables_dir, split, algorithm, algorithm, params, seed)
            stats = models.rmse_row(res["scored_test"]).crossJoin(models.model_bytes(spark, res["path"]))
            rows.append(
                stats.select(
                    F.lit(algorithm).alias("algorithm"),
                    "rmse",
                    F.lit(float(res["seconds"])).alias("train_seconds"),
                    "model_bytes",
                )
            )
        table = rows[0].unionByName(rows[1]).unionByName(rows[2])
        table = _materialise(spark, table)
    finally:
        split.unpersist()
    return choose_model(table, size_limit)


def choose_model(table: DataFrame, size_limit: int | None = None) -> DataFrame:
    """Mark the row with the lowest rmse among models within the size limit;
    a model whose error is unknown comes last."""
    fits = F.lit(True) if size_limit is None else F.col("model_bytes") <= F.lit(int(size_limit))
    ranked = table.withColumn("_fits", fits)
    best = (
        ranked.filter("_fits")
        .agg(F.min_by("algorithm", F.struct(F.isnull("rmse").alias("unknown"), "rmse", "model_bytes", "algorithm")).alias("_best"))
    )
    return ranked.crossJoin(best).select(
        "algorithm", "rmse", "train_seconds", "model_bytes",
        F.coalesce(F.col("algorithm") == F.col("_best"), F.lit(False)).alias("chosen"),
    )


def feature_ablation(
    spark: SparkSession,
    tables_dir: str,
    num_trees: int = 100,
    max_depth: int = 15,
    seed: int = 42,
    parallelism: int | None = None,
) -> DataFrame:
    """Forest hold-out error with all nine candidates and with each left out.

    The ten fits share one persisted split and run as concurrent Spark jobs
    from a thread pool (all ten at once by default), so executors are not
    idle while any one fit is between tree levels.
    """
    training = build.written_training_table(spark, tables_dir)
    rows = cleaning.drop_incomplete_rows(training, schemas.CANDIDATES + ["downloads"])
    labelled = rows.select(*schemas.CANDIDATES, "downloads", "artist_name", "title").withColumn("label", F.col("downloads"))
    labelled = labelled.withColumn("key", names.lookup_key("artist_name", "title", "strict"))
    split = prepared(split_frame(labelled, seed, key_cols=["key"] + schemas.MODEL_INPUTS + ["downloads"]))
    variants = [("none", schemas.CANDIDATES)] + [
        (c, [x for x in schemas.CANDIDATES if x != c]) for c in schemas.CANDIDATES
    ]

    models.require_rows(split.filter(~F.col("is_test")))

    def run(variant):
        left_out, inputs = variant
        pipeline = models.make_pipeline("random_forest", inputs, seed=seed, num_trees=num_trees, max_depth=max_depth)
        model = pipeline.fit(split.filter(~F.col("is_test")))
        r = models.rmse_row(models.score(model, split.filter(F.col("is_test")))).first()
        return (left_out, len(inputs), r["rmse"])

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism or len(variants))) as pool:
            results = list(pool.map(run, variants))
    finally:
        split.unpersist()
    return spark.createDataFrame(results, "left_out string, features_used int, rmse double")


def segmented_models(
    spark: SparkSession, tables_dir: str, algorithm: str = "linear", seed: int = 42
) -> DataFrame:
    """One model per pattern of available features, each row scored by the
    model of its own pattern.

    Rows of the training table (with price and downloads) are grouped by
    which of the six features are present; each pattern with training rows
    gets a model fitted on its present features plus the price. Only a pattern
    without any training row is scored by a price-only model fitted on all of
    them, so every row gets a prediction. Returns
    every row with its pattern, the pattern of the model that scored it,
    its split side, label and prediction; the scored rows are written
    under the work folder. There are at most 2^6 patterns, so the loop
    over them is short.
    """
    training = build.written_training_table(spark, tables_dir)
    rows = training.filter(F.col("mean_price").isNotNull() & F.col("downloads").isNotNull())
    pattern = F.concat_ws(",", *[F.when(F.col(c).isNotNull(), F.lit(c)) for c in schemas.FEATURES])
    rows = rows.withColumns({"pattern": pattern, "label": F.col("downloads")})
    split = prepared(
        split_frame(rows, seed, key_cols=["artist_name", "title", "track_id", "song_id", "mean_price", "downloads"])
    )
    columns = ["track_id", "song_id", "pattern", "model_pattern", "is_test", "label", "prediction"]
    try:
        # The number of patterns is bounded by 2^6, so this list is small.
        modelled = [r["pattern"] for r in split.filter(~F.col("is_test")).select("pattern").distinct().collect()]
        outputs = []
        for p in modelled:
            inputs = [c for c in p.split(",") if c] + ["mean_price"]
            part = split.filter(F.col("pattern") == p)
            model = models.make_pipeline(algorithm, inputs, seed=seed).fit(part.filter(~F.col("is_test")))
            outputs.append(models.score(model, part).withColumn("model_pattern", F.lit(p)).select(columns))
        rare = split.filter(~F.col("pattern").isin(modelled)) if modelled else split
        if not split.filter(~F.col("is_test")).isEmpty():
            fallback = models.make_pipeline(algorithm, ["mean_price"], seed=seed).fit(split.filter(~F.col("is_test")))
            outputs.append(models.score(fallback, rare).withColumn("model_pattern", F.lit("")).select(columns))
        if not outputs:
            return spark.createDataFrame(
                [], "track_id string, song_id string, pattern string, model_pattern string, is_test boolean, "
                "label int, prediction double"
            )
        out = outputs[0]
        for o in outputs[1:]:
            out = out.unionByName(o)
        path = workspace.work_dir(spark, tables_dir, "segmented_predictions")
        out.write.mode("overwrite").parquet(path)
    finally:
        split.unpersist()
    return spark.read.parquet(path)


def experiment_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """A repeatable random subset of the training table: each row kept with
    probability `fraction`, drawn from its values and `seed`."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    training = build.written_training_table(spark, tables_dir)
    return training.filter(models.row_draw(training.columns, seed) < F.lit(float(fraction)))


def sampled_feature_correlations(spark: SparkSession, tables_dir: str, fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Correlations of the seven model inputs with downloads over a sample."""
    sample = experiment_sample(spark, tables_dir, fraction, seed)
    return profiling.feature_correlations(sample, schemas.MODEL_INPUTS)


def shuffled_columns(df: DataFrame, cols: list[str], seed: int = 42) -> DataFrame:
    """Append `shuffled_<c>` for each of `cols`: the value of another random row.
    Rows trade values within random groups of about a thousand, so no task has to
    order all of them."""
    groups = df.count() // 1000 + 1
    order = F.xxhash64(F.lit(int(seed)), *df.columns)
    group = Window.partitionBy(F.pmod(F.xxhash64(order), F.lit(groups)))
    following, whole = group.orderBy(order), group.orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {f"shuffled_{c}": F.coalesce(F.lead(c).over(following), F.first(c).over(whole)) for c in cols}
    )


def model_feature_importances(
    spark: SparkSession, tables_dir: str, model_path: str | None = None, seed: int = 42
) -> DataFrame:
    """How much a saved model (default: the serving model) needs each input:
    the growth of its error over the test rows when that input is shuffled among
    them. Null without test rows; an input the model ignores has importance 0."""
    model = models.load_model(spark, model_path or preset_model_path(spark, tables_dir))
    inputs = model.stages[0].getInputCols()
    test = store_split(spark, tables_dir, seed).where("is_test").select("label", *inputs)
    shuffled = prepared(shuffled_columns(test, inputs, seed))
    try:
        base = models.rmse_row(models.score(model, shuffled)).first()["rmse"]
        rows = []
        for c in inputs:
            error = models.rmse_row(models.score(model, shuffled.withColumn(c, F.col(f"shuffled_{c}")))).first()["rmse"]
            rows.append((models.algorithm_of(model), c, None if base is None else error - base))
    finally:
        shuffled.unpersist()
    rows.sort(key=lambda r: (-(r[2] or 0.0), r[1]))
    return spark.createDataFrame(
        [(*r, n) for n, r in enumerate(rows, 1)], "algorithm string, feature string, importance double, rank int"
    )


def forest_model_path(spark: SparkSession, tables_dir: str, num_trees: int = 100, max_depth: int = 15, seed: int = 42) -> str:
    """Latest saved forest with these settings, trained first when none exists."""
    params = {"num_trees": num_trees, "max_depth": max_depth, "seed": seed}
    name = models.model_name("random_forest", "feature_store", params)
    with workspace.exclusive(f"{models_dir(spark, tables_dir)}/{name}"):
        path = models.latest_model(spark, models_dir(spark, tables_dir), name)
        if path is None:
            train_random_forest_model(spark, tables_dir, num_trees, max_depth, seed)
            path = models.latest_model(spark, models_dir(spark, tables_dir), name)
    return path


def prediction_intervals(
    spark: SparkSession, tables_dir: str, model_path: str | None = None, lower: float = 0.1, upper: float = 0.9
) -> DataFrame:
    """Served predictions with the spread of the forest's trees: for each
    request row, the forest prediction (the mean of its trees), the
    `lower` and `upper` nearest-rank quantiles of the per-tree predictions
    and their standard deviation, so users see how sure an estimate is.
    Defaults to the latest saved 100-tree forest."""
    path = model_path or forest_model_path(spark, tables_dir)
    model = models.load_model(spark, path)
    ex = serving.prediction_examples(spark, tables_dir)
    named = ex.select(
        "query_id", "key", "matched",
        *[F.col("features")[i].alias(c) for i, c in enumerate(schemas.MODEL_INPUTS)],
    )
    trees = models.tree_predictions(model, named)
    stats = models.spread_of("tree_predictions", lower, upper)
    return trees.select(
        "query_id",
        "key",
        "matched",
        stats["mean"].alias("prediction"),
        stats["lower"].alias("lower"),
        stats["upper"].alias("upper"),
        stats["spread"].alias("spread"),
    )

"""Build jobs: from the raw tables to the merged songs, the training sets
and the serving store.

Each public function takes a session and the folder of raw tables and
returns a DataFrame. Jobs that produce a table another job consumes write
it under the shared work folder (see `songcast.workspace`) and return the
written table read back, which cuts the lineage and lets a later run, or a
rerun after lost executors, resume from the file instead of recomputing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from songcast import schemas, workspace
from songcast.functions import names
from songcast.operators import cleaning, linking, models
from songcast.sources import keyed, tables, text, written


# ---------------------------------------------------------------- parsing

def parsed_song_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue with its six numeric fields parsed (null when unparsable)."""
    return cleaning.parse_songs(tables.song_info(spark, tables_dir))


def song_name_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue artist and title in the basic, strict and connectors modes."""
    return cleaning.song_name_keys(tables.song_info(spark, tables_dir))


def download_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sales line, parsed and flagged (`is_parsed`, `is_valid`)."""
    return cleaning.download_validity(tables.download_stats(spark, tables_dir))


def valid_downloads(spark: SparkSession, tables_dir: str, mode: str = "basic") -> DataFrame:
    """Sales lines valid for linking, names normalised for the join."""
    return cleaning.valid_downloads(tables.download_stats(spark, tables_dir), mode)


def valid_play_triplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listening triplets whose count is an integer."""
    return cleaning.filter_valid_plays(tables.play_triplets(spark, tables_dir))


def parsed_query_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request lines split into artist and title, with their lookup key."""
    return cleaning.parse_query_lines(tables.query_lines(spark, tables_dir))


# ------------------------------------------------------------- catalogue

def _kept(spark: SparkSession, tables_dir: str, name: str, build) -> DataFrame:
    """The Parquet table `name` that `build` computes, written when it does not
    exist yet. A join with a written table has a plain shuffle on both sides, so
    adaptive execution can split a hot key; beside an aggregate it cannot."""
    path = workspace.table_dir(spark, tables_dir, name)
    plan = build(spark, tables_dir)
    with workspace.exclusive(path):
        if not workspace.is_complete(spark, path):
            plan.write.mode("overwrite").parquet(path)
        return spark.read.schema(plan.schema).parquet(path)


def _reread(spark: SparkSession, path: str, schema: T.StructType, read, job) -> DataFrame:
    """The comma-separated table at `path` for use by other jobs, through a Parquet
    copy beside it, so that they read only the columns they need. `job` writes the
    table first when it does not exist."""
    copy = path + "_columns"
    with workspace.exclusive(path):
        if not workspace.is_complete(spark, copy):
            table = read() if workspace.is_complete(spark, path) else job()
            table.write.mode("overwrite").parquet(copy)
        return spark.read.schema(schema).parquet(copy)


def _written_layout(spark: SparkSession, path: str, layout: str, job) -> DataFrame:
    """The training file of `layout` at `path`, written by `job` when it does not exist."""
    schema, _ = schemas.LAYOUTS[layout]
    return _reread(spark, path, schema, lambda: written.read_training_file(spark, path, layout), job)


def artist_feature_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-artist mean of each song feature."""
    return linking.artist_averages(parsed_song_info(spark, tables_dir))


def repaired_artist_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist means after the artist-level repairs; artists without
    artist hotness are dropped."""
    return cleaning.repair_artist_averages(artist_feature_averages(spark, tables_dir))


def build_merged_songs(
    spark: SparkSession, tables_dir: str, mode: str = "basic", averages_path: str | None = None
) -> DataFrame:
    """The merged song table as a lazy plan (not written). Artist means are
    computed from the songs unless a written means table is given."""
    if averages_path:
        averages = written.read_artist_averages(spark, averages_path)
    else:
        averages = _kept(spark, tables_dir, "artist_means", artist_feature_averages)
    return linking.merge_songs(parsed_song_info(spark, tables_dir), averages, mode=mode)


def merged_songs_path(spark: SparkSession, tables_dir: str) -> str:
    return workspace.table_dir(spark, tables_dir, "merged_songs")


def merged_songs(
    spark: SparkSession, tables_dir: str, out_path: str | None = None, averages_path: str | None = None
) -> DataFrame:
    """Catalogue job: build the merged song table, write it as 17 headerless
    comma fields (replacing earlier output) and return the written table.
    Given artist means need an output path of their own, as later jobs start
    from the default one."""
    if averages_path and not out_path:
        raise ValueError("give an out_path with averages_path")
    path = out_path or merged_songs_path(spark, tables_dir)
    with workspace.exclusive(path):
        written.write_merged_songs(build_merged_songs(spark, tables_dir, averages_path=averages_path), path)
        return written.read_merged_songs(spark, path)


def written_merged_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written merged song table, built first when it does not exist."""
    path = merged_songs_path(spark, tables_dir)
    return _reread(
        spark, path, schemas.MERGED_SONGS,
        lambda: written.read_merged_songs(spark, path), lambda: merged_songs(spark, tables_dir, path),
    )


def repaired_song_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged songs with each missing feature taken from the artist means."""
    merged = written_merged_songs(spark, tables_dir)
    return cleaning.impute_from_artist_averages(merged).select(
        "track_id", "song_id", "artist_id", *schemas.FEATURES
    )


# ------------------------------------------------------------ engagement

def jam_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jam lines per track."""
    return linking.jam_counts(tables.jam_links(spark, tables_dir))


def play_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total valid play count per song, as a 64-bit integer."""
    return linking.play_totals(valid_play_triplets(spark, tables_dir))


def written_counts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The written jam counts and play totals, which all training sets share."""
    return _kept(spark, tables_dir, "jam_counts", jam_counts), _kept(spark, tables_dir, "play_totals", play_totals)


# -------------------------------------------------------- training table

TRAINING_DIRS = {"basic": "training_table", "strict": "training_table_strict", "connectors": "training_table_connectors"}


def training_table_path(spark: SparkSession, tables_dir: str, mode: str = "basic") -> str:
    return workspace.table_dir(spark, tables_dir, TRAINING_DIRS[mode])


def build_training_table(spark: SparkSession, tables_dir: str, mode: str = "basic") -> DataFrame:
    """The training table as a lazy plan: repaired songs paired with valid
    sales by names normalised in `mode`, plus jam and play counts.

    The basic mode starts from the written merged song table; the strict
    modes normalise the raw catalogue names themselves.
    """
    if mode not in names.MODES:
        raise ValueError(f"unknown name mode {mode!r}; expected one of {names.MODES}")
    if mode == "basic":
        merged = written_merged_songs(spark, tables_dir)
    else:
        merged = build_merged_songs(spark, tables_dir, mode=mode)
    songs = cleaning.impute_from_artist_averages(merged)
    return linking.build_training_table(
        songs,
        valid_downloads(spark, tables_dir, mode),
        *written_counts(spark, tables_dir),
    )


def training_table(spark: SparkSession, tables_dir: str, mode: str = "basic", out_path: str | None = None) -> DataFrame:
    """Training-table job: build, write with a header (replacing earlier
    output) and return the written table."""
    path = out_path or training_table_path(spark, tables_dir, mode)
    with workspace.exclusive(path):
        written.write_training_table(build_training_table(spark, tables_dir, mode), path)
        return written.read_training_file(spark, path, "named15")


def training_table_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training table linked by punctuation-free names."""
    return training_table(spark, tables_dir, "strict")


def training_table_connectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training table linked by names without punctuation and the words
    and, feat and vs."""
    return training_table(spark, tables_dir, "connectors")


def written_training_table(spark: SparkSession, tables_dir: str, mode: str = "basic") -> DataFrame:
    """The written training table, built first when it does not exist."""
    path = training_table_path(spark, tables_dir, mode)
    return _written_layout(spark, path, "named15", lambda: training_table(spark, tables_dir, mode, path))


def training_table_from_text(
    spark: SparkSession,
    songs_path: str,
    downloads_path: str,
    jams_path: str,
    plays_path: str,
    averages_path: str,
    merged_path: str,
    out_path: str,
) -> DataFrame:
    """The training table from delimited text files and supplied artist means.

    Every file but the means starts with a header line. Fields go by position; a
    short line has nulls. The means are used as given: an artist without a line
    has no songs in the result, and repeated lines repeat the artist's songs. The
    merged songs are written to `merged_path` without a header, the training table
    to `out_path` with one; both replace earlier output.
    """
    songs = cleaning.parse_songs(text.scan_songs(spark, songs_path))
    averages = text.scan_artist_averages(spark, averages_path)
    merged = linking.join_artist_averages(names.normalize_names(songs, mode="basic"), averages)
    written.write_merged_songs(merged, merged_path)
    table = linking.build_training_table(
        cleaning.impute_from_artist_averages(written.read_merged_songs(spark, merged_path)),
        cleaning.valid_downloads(text.scan_downloads(spark, downloads_path), "basic"),
        linking.jam_counts(text.scan_jams(spark, jams_path)),
        linking.play_totals(cleaning.filter_valid_plays(text.scan_plays(spark, plays_path))),
    )
    written.write_training_table(table, out_path)
    return written.read_training_file(spark, out_path, "named15")


# ---------------------------------------------------- early training sets

def _complete_song_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs with all six features present (no repair, no artist filter)
    paired with valid sales by basic names."""
    songs = names.normalize_names(parsed_song_info(spark, tables_dir), mode="basic")
    complete = cleaning.drop_incomplete_rows(songs, schemas.FEATURES)
    return linking.join_downloads(complete, valid_downloads(spark, tables_dir, "basic"))


def build_inner_join_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    songs = names.normalize_names(parsed_song_info(spark, tables_dir), mode="basic")
    joined = linking.join_all_inner(
        songs, valid_downloads(spark, tables_dir, "basic"), *written_counts(spark, tables_dir)
    )
    return joined.select(schemas.INNER13.fieldNames())


def build_left_join_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = _complete_song_sales(spark, tables_dir)
    jams, plays = written_counts(spark, tables_dir)
    joined = linking.join_play_totals(linking.join_jam_counts(pairs, jams), plays)
    return cleaning.fill_missing_counts(joined).select(schemas.NUMERIC11.fieldNames())


def inner_join_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strictest training set: complete songs inner-joined to sales,
    jams and plays, written with a header (price-first layout)."""
    path = workspace.table_dir(spark, tables_dir, "inner_join_dataset")
    with workspace.exclusive(path):
        written.write_layout(build_inner_join_dataset(spark, tables_dir), path, "inner13")
        return written.read_training_file(spark, path, "inner13")


def left_join_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete songs linked to sales, missing counts set to zero, written
    with a header (numeric layout)."""
    path = workspace.table_dir(spark, tables_dir, "left_join_dataset")
    with workspace.exclusive(path):
        written.write_layout(build_left_join_dataset(spark, tables_dir), path, "numeric11")
        return written.read_training_file(spark, path, "numeric11")


# ------------------------------------------------------ labelled examples

def to_examples(df: DataFrame, layout: str) -> DataFrame:
    """A training file of `layout` to (`label`, `features`): distinct rows,
    rows with any null dropped, then the label and the layout's vector order."""
    _, order = schemas.LAYOUTS[layout]
    clean = cleaning.drop_incomplete_rows(cleaning.distinct_rows(df))
    return models.select_label_features(clean, order)


def training_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled examples from the written training table."""
    return to_examples(written_training_table(spark, tables_dir), "named15")


def training_examples_inner13(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled examples from the written inner-join set, price first."""
    path = workspace.table_dir(spark, tables_dir, "inner_join_dataset")
    df = _written_layout(spark, path, "inner13", lambda: inner_join_dataset(spark, tables_dir))
    return to_examples(df, "inner13")


def training_examples_numeric11(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled examples from the written left-join set."""
    path = workspace.table_dir(spark, tables_dir, "left_join_dataset")
    df = _written_layout(spark, path, "numeric11", lambda: left_join_dataset(spark, tables_dir))
    return to_examples(df, "numeric11")


# ----------------------------------------------------------- feature store

STORE_COLUMNS = schemas.FEATURE_STORE.fieldNames()


def build_feature_store(training: DataFrame) -> DataFrame:
    """Key each training row by strict artist and title, keep the seven
    inputs and the download count, and drop exact repeats. The key is not
    made unique: one key with different values keeps every version."""
    return cleaning.add_lookup_key(training, "strict").select(STORE_COLUMNS).distinct()


STORE_DIRS = {"basic": "feature_store", "strict": "feature_store_strict", "connectors": "feature_store_connectors"}


def feature_store_path(spark: SparkSession, tables_dir: str, mode: str = "basic") -> str:
    return workspace.table_dir(spark, tables_dir, STORE_DIRS[mode])


def feature_store(spark: SparkSession, tables_dir: str, mode: str = "basic") -> DataFrame:
    """Serving-store job: build from the written training table of `mode`, write
    with a header (replacing earlier output) and return the written store."""
    path = feature_store_path(spark, tables_dir, mode)
    with workspace.exclusive(path):
        written.write_csv(build_feature_store(written_training_table(spark, tables_dir, mode)), path, header=True)
        return written.read_training_file(spark, path, "keyed9")


def written_feature_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written serving store, built first when it does not exist."""
    path = feature_store_path(spark, tables_dir)
    return _written_layout(spark, path, "keyed9", lambda: feature_store(spark, tables_dir))


def store_index(spark: SparkSession, tables_dir: str) -> keyed.KeyedTable:
    """The serving store in buckets by key, for lookups of few requests; written first when
    it does not exist."""
    path = feature_store_path(spark, tables_dir) + "_index"
    with workspace.exclusive(path):
        if not workspace.is_complete(spark, path):
            keyed.write(written_feature_store(spark, tables_dir), path)
        return keyed.KeyedTable(spark, path)

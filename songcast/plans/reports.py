"""Data-quality, coverage and correlation reports over the raw tables and
the build jobs' outputs. Every report is a small DataFrame computed by
distributed aggregation; row-level listings keep every qualifying row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from songcast import schemas
from songcast.functions import names
from songcast.operators import cleaning, linking, profiling
from songcast.plans import build
from songcast.sources import tables


# ------------------------------------------------------------ raw quality

def _quality_row(name: str, df: DataFrame, bad) -> DataFrame:
    """(table_name, rows, repeated_rows, bad_rows) in one aggregation pass.

    Rows are grouped by their whole content (nulls equal); the rule is a
    function of the row, so every copy in a group shares its flag. Partial
    aggregation collapses repeats before the shuffle.
    """
    groups = df.withColumn("_bad", bad).groupBy(*df.columns, "_bad").agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_n") - F.count(F.lit(1)), F.lit(0)).cast("bigint").alias("repeated_rows"),
        F.coalesce(F.sum(F.when(F.col("_bad"), F.col("_n"))), F.lit(0)).cast("bigint").alias("bad_rows"),
    )


def raw_input_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, exact repeats and rows failing each raw table's rule.

    Never raises on bad data: bad rows are counted. Each table costs one
    grouped aggregation (see `_quality_row`).
    """
    songs = tables.song_info(spark, tables_dir)
    song_bad = F.lit(False)
    for c in schemas.FEATURES:
        song_bad = song_bad | cleaning.parse_double(c).isNull()
    sales = tables.download_stats(spark, tables_dir)
    jams = tables.jam_links(spark, tables_dir)
    blank_track = F.coalesce(F.length(F.regexp_replace("track_id", r"^\s+|\s+$", "")) == 0, F.lit(False))
    plays = tables.play_triplets(spark, tables_dir)
    queries = tables.query_lines(spark, tables_dir)
    query_key = cleaning.query_line_key("line")
    parts = [
        _quality_row("song_info", songs, song_bad),
        _quality_row("download_stats", sales, ~cleaning.download_flags()[1]),
        _quality_row("jam_links", jams, F.col("jammed_at").isNull() | blank_track),
        _quality_row("play_triplets", plays, cleaning.parse_int("play_count").isNull()),
        _quality_row("query_lines", queries, query_key.isNull()),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conflicting_track_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track ids delivered with two or more different row contents.

    Distinct rows are counted per track from a (track, row) pre-aggregation,
    so a hot track never gathers its raw rows in one task.
    """
    songs = tables.song_info(spark, tables_dir)
    versions = songs.groupBy(*songs.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_track = versions.groupBy("track_id").agg(
        F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("versions")
    )
    return per_track.filter(F.col("versions") >= 2).select("track_id", "row_count", "versions")


# ------------------------------------------------------------ catalogue

def missing_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature: rows, missing rows, artists and artists with no value."""
    parsed = build.parsed_song_info(spark, tables_dir)
    per_artist = parsed.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("n"), *[F.count(c).alias(f"{c}__present") for c in schemas.FEATURES]
    )
    aggs = [F.sum("n").alias("_rows"), F.count(F.lit(1)).alias("_artists")]
    for c in schemas.FEATURES:
        aggs.append((F.sum("n") - F.sum(f"{c}__present")).alias(f"{c}__missing_rows"))
        aggs.append(F.count_if(F.col(f"{c}__present") == 0).alias(f"{c}__artists_without_value"))
    wide = per_artist.agg(*aggs)
    wide = wide.withColumns(
        {f"{c}__rows": F.col("_rows") for c in schemas.FEATURES}
        | {f"{c}__artists": F.col("_artists") for c in schemas.FEATURES}
    )
    fields = ["rows", "missing_rows", "artists", "artists_without_value"]
    out = profiling.stack_wide(wide, schemas.FEATURES, fields, "feature")
    return out.select(
        "feature",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("missing_rows"), F.lit(0)).cast("bigint").alias("missing_rows"),
        F.col("artists").cast("bigint"),
        F.col("artists_without_value").cast("bigint"),
    )


def artists_without_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each (artist, feature) with no value on any of the artist's rows."""
    parsed = build.parsed_song_info(spark, tables_dir)
    return profiling.groups_without_value(parsed, "artist_id", schemas.FEATURES)


def hotness_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of song hotness with artist hotness in the catalogue."""
    parsed = build.parsed_song_info(spark, tables_dir)
    return parsed.agg(
        profiling.pearson("song_hotness", "artist_hotness").alias("r"),
        profiling.pair_count("song_hotness", "artist_hotness").alias("rows"),
    )


def imputation_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature: merged songs keeping their value, taking the artist
    mean, or staying missing."""
    merged = build.written_merged_songs(spark, tables_dir)
    aggs = []
    for c in schemas.FEATURES:
        own, avg = F.col(c).isNotNull(), F.col(f"avg_{c}").isNotNull()
        aggs += [
            F.count_if(own).alias(f"{c}__own"),
            F.count_if(~own & avg).alias(f"{c}__from_artist"),
            F.count_if(~own & ~avg).alias(f"{c}__missing"),
        ]
    return profiling.stack_wide(merged.agg(*aggs), schemas.FEATURES, ["own", "from_artist", "missing"], "feature")


def normalisation_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict lookup keys shared by two or more different catalogue songs."""
    songs = tables.song_info(spark, tables_dir)
    keyed = songs.select(
        names.lookup_key("artist_name", "title", "strict").alias("key"), "song_id", "artist_name", "title"
    ).filter(F.col("key").isNotNull())
    out = keyed.groupBy("key").agg(
        F.count_distinct("song_id").alias("songs"),
        F.count_distinct("artist_name").alias("artist_spellings"),
        F.count_distinct("title").alias("title_spellings"),
    )
    return out.filter(F.col("songs") >= 2)


def artist_engagement_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per artist: distinct tracks and songs, and their jams and plays.

    Engagement is aggregated per track and per song first; the catalogue is
    reduced to distinct (artist, track) and (artist, song) pairs, so
    repeated catalogue rows do not add.
    """
    songs = tables.song_info(spark, tables_dir)
    tracks = songs.select("artist_id", "track_id").distinct()
    track_side = (
        linking.join_jam_counts(tracks, build.jam_counts(spark, tables_dir))
        .groupBy("artist_id")
        .agg(F.count("track_id").alias("tracks"), F.coalesce(F.sum("jam_count"), F.lit(0)).alias("jams"))
    )
    song_pairs = songs.select("artist_id", "song_id").distinct()
    song_side = (
        linking.join_play_totals(song_pairs, build.play_totals(spark, tables_dir))
        .groupBy("artist_id")
        .agg(F.count("song_id").alias("songs"), F.coalesce(F.sum("taste_count"), F.lit(0)).alias("plays"))
    )
    return track_side.join(song_side, "artist_id", "full").select(
        "artist_id",
        F.coalesce("tracks", F.lit(0)).cast("bigint").alias("tracks"),
        F.coalesce("songs", F.lit(0)).cast("bigint").alias("songs"),
        F.coalesce("jams", F.lit(0)).cast("bigint").alias("jams"),
        F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays"),
    )


# ------------------------------------------------------------ listening

def listeners_per_song(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listeners, valid rows and total plays per song.

    Spark plans the distinct count as a (song, user) pre-aggregation and a
    second aggregation by song, so a song with a large share of rows is
    spread over many tasks before it is counted.
    """
    plays = build.valid_play_triplets(spark, tables_dir)
    return plays.groupBy("song_id").agg(
        F.count_distinct("user_id").alias("listeners"),
        F.count(F.lit(1)).alias("play_rows"),
        F.sum(F.col("play_count").cast("bigint")).alias("plays"),
    )


# Base-2 logarithm of the sketch's registers: an error of about 0.8 %.
LISTENER_SKETCH_SIZE = 14


def approx_listeners_per_song(spark: SparkSession, tables_dir: str, size: int = LISTENER_SKETCH_SIZE) -> DataFrame:
    """Approximate distinct listeners per song with a HyperLogLog sketch: partial
    sketches are mergeable, so no (song, user) shuffle is needed, and a sketch of few
    listeners holds just these, so rare songs take little memory."""
    plays = build.valid_play_triplets(spark, tables_dir)
    sketches = plays.groupBy("song_id").agg(F.hll_sketch_agg("user_id", size).alias("sketch"))
    return sketches.select("song_id", F.hll_sketch_estimate("sketch").alias("listeners_estimate"))


# ------------------------------------------------------------ linking

def name_match_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name mode: valid sales, sales and songs with a partner, pairs."""
    parsed = build.parsed_song_info(spark, tables_dir)
    repaired = cleaning.repair_artist_averages(linking.artist_averages(parsed))
    kept = parsed.join(repaired.select("artist_id"), "artist_id", "left_semi")
    songs = kept.select("artist_name", "title")
    sales = cleaning.filter_valid_downloads(tables.download_stats(spark, tables_dir)).select("artist_name", "title")
    parts = []
    for mode in names.MODES:
        s = songs.select(*[names.normalize(c, mode).alias(c) for c in ("artist_name", "title")])
        d = sales.select(*[names.normalize(c, mode).alias(c) for c in ("artist_name", "title")])
        # Rows per (artist, title) on each side, then one full outer join:
        # pair counts are products of group sizes, so pairs are never
        # materialised, and null names (which never pair) stay unmatched.
        s_keys = s.groupBy("artist_name", "title").agg(F.count(F.lit(1)).alias("n_songs"))
        d_keys = d.groupBy("artist_name", "title").agg(F.count(F.lit(1)).alias("n_sales"))
        both = s_keys.join(d_keys, ["artist_name", "title"], "full")
        parts.append(
            both.agg(
                F.lit(mode).alias("mode"),
                F.coalesce(F.sum("n_sales"), F.lit(0)).cast("bigint").alias("valid_sales"),
                F.coalesce(F.sum(F.when(F.col("n_songs").isNotNull(), F.col("n_sales"))), F.lit(0))
                .cast("bigint").alias("matched_sales"),
                F.coalesce(F.sum(F.when(F.col("n_sales").isNotNull(), F.col("n_songs"))), F.lit(0))
                .cast("bigint").alias("matched_songs"),
                F.coalesce(F.sum(F.col("n_songs") * F.col("n_sales")), F.lit(0)).cast("bigint").alias("pairs"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unlinked_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sales naming no catalogue song under strict matching."""
    sales = cleaning.filter_valid_downloads(tables.download_stats(spark, tables_dir))
    keyed = sales.withColumns({"_a": names.strict("artist_name"), "_t": names.strict("title")})
    songs = tables.song_info(spark, tables_dir).select(
        names.strict("artist_name").alias("_a"), names.strict("title").alias("_t")
    ).filter(F.col("_a").isNotNull() & F.col("_t").isNotNull()).distinct()
    return keyed.join(songs, ["_a", "_t"], "left_anti").select("artist_name", "title", "mean_price", "downloads")


def coverage_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and catalogue share kept by each successive linking strategy."""
    catalogue = tables.song_info(spark, tables_dir).agg(F.count_distinct("track_id").alias("catalogue"))
    # The left-join set keeps every (complete song, sale) pair and its count
    # sides are unique per key, so its rows and tracks are those of the pairs.
    steps = [
        (1, "all_inner", build.build_inner_join_dataset(spark, tables_dir)),
        (2, "left_joins", build._complete_song_sales(spark, tables_dir)),
        (3, "imputed_basic", build.written_training_table(spark, tables_dir, "basic")),
        (4, "imputed_strict", build.written_training_table(spark, tables_dir, "strict")),
        (5, "imputed_connectors", build.written_training_table(spark, tables_dir, "connectors")),
    ]
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("track_id").alias("tracks")).select(
            F.lit(step).alias("step"), F.lit(name).alias("strategy"), "rows", "tracks"
        )
        for step, name, df in steps
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.crossJoin(catalogue).select(
        "step",
        "strategy",
        "rows",
        "tracks",
        F.try_divide(F.col("tracks").cast("double"), F.nullif(F.col("catalogue"), F.lit(0))).alias("catalogue_share"),
    )


# ------------------------------------------------------- training table

def feature_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global means of the training table's features, label and counts."""
    training = build.written_training_table(spark, tables_dir)
    cols = schemas.MODEL_INPUTS + ["downloads", "jam_count", "taste_count"]
    return training.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols])


def feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of each candidate feature with downloads."""
    return profiling.feature_correlations(build.written_training_table(spark, tables_dir), schemas.CANDIDATES)


def correlated_feature_selection(spark: SparkSession, tables_dir: str, threshold: float) -> DataFrame:
    """Model inputs whose |r| with downloads is at least `threshold` (0 to 1)."""
    if not 0 <= threshold <= 1:
        raise ValueError(f"threshold must lie in [0, 1], not {threshold}")
    corr = profiling.feature_correlations(build.written_training_table(spark, tables_dir), schemas.MODEL_INPUTS)
    return corr.filter(F.col("r").isNotNull() & (F.abs("r") >= F.lit(float(threshold)))).select("feature", "r")


def count_fill_correlation_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each count's correlation with downloads, zero-filled and over matched
    rows only (a row is matched when its track or song has a count row)."""
    training = build.written_training_table(spark, tables_dir)
    jam_keys = build.jam_counts(spark, tables_dir).select("track_id", F.lit(True).alias("jam_matched"))
    play_keys = build.play_totals(spark, tables_dir).select("song_id", F.lit(True).alias("taste_matched"))
    marked = training.join(jam_keys, "track_id", "left").join(play_keys, "song_id", "left")
    aggs = []
    for c, m in (("jam_count", "jam_matched"), ("taste_count", "taste_matched")):
        aggs += [
            profiling.pearson(c, "downloads").alias(f"{c}__r_zero_filled"),
            profiling.pair_count(c, "downloads").alias(f"{c}__rows_zero_filled"),
            profiling.pearson(F.when(F.col(m), F.col(c)), "downloads").alias(f"{c}__r_matched"),
            profiling.pair_count(F.when(F.col(m), F.col(c)), "downloads").alias(f"{c}__rows_matched"),
        ]
    fields = ["r_zero_filled", "rows_zero_filled", "r_matched", "rows_matched"]
    return profiling.stack_wide(marked.agg(*aggs), ["jam_count", "taste_count"], fields, "count_name")


def incomplete_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows still lacking a feature, with the names of the gaps."""
    training = build.written_training_table(spark, tables_dir)
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in schemas.FEATURES]), lambda x: x.isNotNull()
    )
    return (
        training.withColumn("missing", missing)
        .filter(F.size("missing") > 0)
        .select("artist_name", "title", "track_id", "song_id", "missing")
    )


def ambiguous_store_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store keys holding two or more rows."""
    store = build.written_feature_store(spark, tables_dir)
    out = (
        store.filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("store_rows"),
            F.min("downloads").alias("min_downloads"),
            F.max("downloads").alias("max_downloads"),
        )
    )
    return out.filter(F.col("store_rows") >= 2)


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each stage of the build and serve jobs."""
    from songcast.plans import serving

    lookups = serving.feature_lookup(spark, tables_dir)
    return profiling.row_counts(
        {
            "catalogue_rows": tables.song_info(spark, tables_dir),
            "merged_songs": build.written_merged_songs(spark, tables_dir),
            "valid_downloads": build.valid_downloads(spark, tables_dir),
            "training_table": build.written_training_table(spark, tables_dir),
            "feature_store": build.written_feature_store(spark, tables_dir),
            "lookup_rows": lookups,
            "unmatched_lookup_rows": lookups.filter(~F.col("matched")),
        }
    )


# ------------------------------------------------------------ additions

def artist_download_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per linked artist (basic-normalised name in the training table): sale
    lines, distinct tracks and songs, total downloads and mean price, to see
    which artists drive downloads. A sale counts once, however many tracks
    share its title."""
    training = build.written_training_table(spark, tables_dir)
    linked = training.groupBy("artist_name").agg(
        F.count_distinct("track_id").alias("tracks"), F.count_distinct("song_id").alias("songs")
    )
    sales = build.valid_downloads(spark, tables_dir).join(training, ["artist_name", "title"], "left_semi")
    totals = sales.groupBy("artist_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("downloads").cast("bigint")).alias("total_downloads"),
        F.avg("mean_price").alias("avg_price"),
    )
    return totals.join(linked, "artist_name").select(
        "artist_name", "rows", "tracks", "songs", "total_downloads", "avg_price"
    )


_DAY_MICROS = 86_400_000_000


def jam_arrival_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late jam lines arrive: rows by the delay between making and arrival
    in days, rounded up, with the share and cumulative share of dated rows. The
    cumulative share at a delay is the fraction of rows that a streaming
    watermark of that many days would still accept."""
    jams = tables.jam_links(spark, tables_dir).filter(F.col("jammed_at").isNotNull())
    delay = F.ceil((F.unix_micros("arrived_at") - F.unix_micros("jammed_at")) / F.lit(_DAY_MICROS)).cast("int")
    per_day = jams.groupBy(delay.alias("delay_days")).agg(F.count(F.lit(1)).alias("rows"))
    # One row per distinct delay (a few dozen), so a single-partition window
    # over the aggregate is cheap.
    total = F.sum("rows").over(Window.partitionBy())
    running = F.sum("rows").over(Window.orderBy("delay_days").rowsBetween(Window.unboundedPreceding, 0))
    return per_day.select(
        "delay_days",
        "rows",
        (F.col("rows") / total).alias("share"),
        (running / total).alias("cumulative_share"),
    )


def jamming_users_per_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track, its distinct jams, the distinct users who made them and the
    jams whose user is unknown. A track's jams are counted per user before they
    meet, so that a hot track is small by then."""
    jams = tables.jam_links(spark, tables_dir).select("track_id", "jam_id").distinct()
    makers = tables.jam_users(spark, tables_dir).groupBy("jam_id").agg(F.min("user_id").alias("user_id"))
    per_user = jams.join(makers, "jam_id", "left").groupBy("track_id", "user_id").agg(F.count("*").alias("jams"))
    return per_user.groupBy("track_id").agg(
        F.count("user_id").alias("users"),
        F.sum("jams").alias("jams"),
        F.coalesce(F.sum(F.when(F.isnull("user_id"), F.col("jams"))), F.lit(0)).cast("bigint").alias("unknown_jams"),
    )


# ---------------------------------------------------------- suggested links

def _frequent_words(texts: DataFrame, words: str) -> DataFrame:
    """One row with a map `<words>_counts` from each word in over a thousandth of
    the texts to its number of texts; the map thus holds at most a thousand times
    the mean number of words a text."""
    total = texts.agg(F.count("*").alias("texts"))
    counts = texts.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    frequent = counts.crossJoin(F.broadcast(total)).where("n * 1000 > texts")
    return frequent.agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias(f"{words}_counts"))


def _signature(words: str) -> Column:
    """The rarest words of a set, so many that two sets that share more than half
    of all their words have one of these in common."""
    counts = F.col(f"{words}_counts")
    ranked = F.array_sort(F.transform(words, lambda w: F.struct(F.coalesce(counts[w], F.lit(0)).alias("n"), w.alias("word"))))
    size = F.size(words)
    return F.slice(ranked, F.lit(1), size - F.floor(size / 2).cast("int"))["word"]


def suggest_links(sales: DataFrame, songs: DataFrame, above: float = 0.5) -> DataFrame:
    """Pairs of a sale and a song (`artist_name`, `title`) whose artists and titles
    each share more than `above` (at least 0.5) of their words.

    Sets with such a share have one of their rarer words in common, so only pairs
    that meet in a rare artist word and a rare title word are compared.
    """
    if not 0.5 <= above < 1:
        raise ValueError(f"above must lie in [0.5, 1), not {above}")

    def worded(df: DataFrame, side: str) -> DataFrame:
        texts = df.select("artist_name", "title").distinct()
        return texts.select(
            F.lit(side).alias("side"), "artist_name", "title",
            names.word_set("artist_name").alias("artist_words"), names.word_set("title").alias("title_words"),
        ).where((F.size("artist_words") > 0) & (F.size("title_words") > 0))

    texts = worded(sales, "sale").unionByName(worded(songs, "song"))
    for words in ("artist_words", "title_words"):
        texts = texts.crossJoin(F.broadcast(_frequent_words(texts.select(words), words)))
    keyed = texts.withColumn("artist_key", F.explode(_signature("artist_words")))
    keyed = keyed.withColumn("title_key", F.explode(_signature("title_words")))

    def half(side: str) -> DataFrame:
        columns = {c: f"{side}_{c}" for c in ("artist_name", "title", "artist_words", "title_words")}
        return keyed.where(F.col("side") == side).select(
            "artist_key", "title_key", *[F.col(c).alias(new) for c, new in columns.items()]
        )

    def similarity(words: str) -> Column:
        a, b = f"sale_{words}", f"song_{words}"
        return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))

    pairs = half("sale").join(half("song"), ["artist_key", "title_key"]).select(
        F.col("sale_artist_name").alias("sale_artist"), "sale_title",
        F.col("song_artist_name").alias("song_artist"), "song_title",
        similarity("artist_words").alias("artist_similarity"), similarity("title_words").alias("title_similarity"),
    )
    return pairs.where((F.col("artist_similarity") > above) & (F.col("title_similarity") > above)).distinct()


def suggested_sale_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs whose names share most words with a sale that exact names cannot link."""
    songs = tables.song_info(spark, tables_dir).where(F.col("title").isNotNull())
    return suggest_links(unlinked_downloads(spark, tables_dir), songs)

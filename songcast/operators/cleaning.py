"""Parsing, validity rules and missing-value repair.

Every rule is a column expression over whole tables: bad values become
null and bad rows are flagged or filtered, never raised, so one dirty line
cannot stop a job over billions of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songcast import schemas
from songcast.functions import names
from songcast.functions.parsing import parse_double, parse_int

SONG_TEXT = ["track_id", "artist_id", "song_id", "artist_name", "title"]


def parse_songs(songs: DataFrame) -> DataFrame:
    """Catalogue rows with the six features parsed to doubles (null when
    unparsable). Ids and names are copied unchanged; `year` is not read."""
    return songs.select(*SONG_TEXT, *[parse_double(c).alias(c) for c in ["duration", "loudness", "tempo"]],
                        *[parse_double(c).alias(c) for c in ["artist_familiarity", "artist_hotness", "song_hotness"]])


def song_name_keys(songs: DataFrame) -> DataFrame:
    """Artist and title of each catalogue row in the three matching modes."""
    cols = [F.col("track_id")]
    for mode in names.MODES:
        cols.append(names.normalize("artist_name", mode).alias(f"artist_{mode}"))
        cols.append(names.normalize("title", mode).alias(f"title_{mode}"))
    return songs.select(*cols)


def _non_empty_basic(c: str) -> Column:
    return F.coalesce(F.length(names.basic(c)) > 0, F.lit(False))


def download_flags() -> tuple[Column, Column]:
    """(`is_parsed`, `is_valid`) of a raw sales line, as expressions.

    `is_parsed`: title, price, count and confidence present and both numbers
    parse. `is_valid`: parsed, price and count above zero, confidence not
    empty (blank counts as present), and both names non-empty after basic
    normalisation.
    """
    price, count = parse_double("mean_price"), parse_int("downloads")
    is_parsed = (
        F.col("title").isNotNull() & price.isNotNull() & count.isNotNull() & F.col("confidence").isNotNull()
    )
    is_valid = (
        is_parsed
        & (price > 0)
        & (count > 0)
        & (F.col("confidence") != "")
        & _non_empty_basic("artist_name")
        & _non_empty_basic("title")
    )
    return F.coalesce(is_parsed, F.lit(False)), F.coalesce(is_valid, F.lit(False))


def download_validity(downloads: DataFrame) -> DataFrame:
    """Every sales line with its parsed numbers and the two flags of
    `download_flags`; bad lines stay visible instead of failing the job."""
    is_parsed, is_valid = download_flags()
    return downloads.select(
        "artist_name",
        "title",
        parse_double("mean_price").alias("mean_price"),
        parse_int("downloads").alias("downloads"),
        "confidence",
        is_parsed.alias("is_parsed"),
        is_valid.alias("is_valid"),
    )


def filter_valid_downloads(downloads: DataFrame) -> DataFrame:
    """Valid sales lines with raw names: parsed numbers, no flags."""
    return (
        download_validity(downloads)
        .filter(F.col("is_valid"))
        .select("artist_name", "title", "mean_price", "downloads", "confidence")
    )


def valid_downloads(downloads: DataFrame, mode: str = "basic") -> DataFrame:
    """Valid sales lines with names normalised in `mode` for linking.

    In the strict modes a name may normalise to null; such a sale is kept
    here but can never pair in a join.
    """
    return names.normalize_names(filter_valid_downloads(downloads), mode=mode)


def filter_valid_plays(plays: DataFrame) -> DataFrame:
    """Listening triplets whose count is an integer, count as int."""
    return plays.select("user_id", "song_id", parse_int("play_count").alias("play_count")).filter(
        F.col("play_count").isNotNull()
    )


def parse_query_lines(queries: DataFrame, mode: str = "strict") -> DataFrame:
    """Split `artist;title[;...]` request lines and build the lookup key.

    The title is null when the line has no semicolon; fields are not
    trimmed. The key is null when either normalised part is null.
    """
    parts = F.split(F.col("line"), ";", -1)
    return (
        queries.select("query_id", parts.alias("_parts"))
        .select(
            "query_id",
            F.get(F.col("_parts"), 0).alias("artist_name"),
            F.get(F.col("_parts"), 1).alias("title"),
        )
        .withColumn("key", names.lookup_key("artist_name", "title", mode))
    )


def query_line_key(line: str = "line", mode: str = "strict") -> Column:
    """The lookup key of a raw request line, as one expression."""
    parts = F.split(F.col(line), ";", -1)
    return names.lookup_key(F.get(parts, 0), F.get(parts, 1), mode)


def impute_song_hotness(averages: DataFrame) -> DataFrame:
    """An artist with no song hotness at all takes their artist hotness."""
    return averages.withColumn(
        "avg_song_hotness", F.coalesce("avg_song_hotness", "avg_artist_hotness")
    )


def impute_familiarity(averages: DataFrame, value: float = 0.5) -> DataFrame:
    """An artist with no familiarity at all takes a constant (0.5)."""
    return averages.withColumn(
        "avg_artist_familiarity", F.coalesce("avg_artist_familiarity", F.lit(float(value)))
    )


def drop_artists_without_hotness(averages: DataFrame) -> DataFrame:
    """Remove artists with no artist hotness; their songs then drop out."""
    return averages.filter(F.col("avg_artist_hotness").isNotNull())


def repair_artist_averages(averages: DataFrame) -> DataFrame:
    """The artist-level repairs in order: drop, then song hotness, then familiarity."""
    return impute_familiarity(impute_song_hotness(drop_artists_without_hotness(averages)))


def impute_from_artist_averages(merged: DataFrame) -> DataFrame:
    """Each missing song feature takes its artist's (repaired) mean.

    A present value, zero included, is never changed.
    """
    return merged.withColumns({c: F.coalesce(F.col(c), F.col(f"avg_{c}")) for c in schemas.FEATURES})


def fill_missing_counts(df: DataFrame, value: int = 0, cols=("jam_count", "taste_count")) -> DataFrame:
    """Unmatched engagement counts become `value`."""
    present = [c for c in cols if c in df.columns]
    return df.na.fill(value, present) if present else df


def fill_feature_defaults(df: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Fill each null with its serving default, only for columns present."""
    defaults = schemas.SERVING_DEFAULTS if defaults is None else defaults
    present = {c: v for c, v in defaults.items() if c in df.columns}
    return df.na.fill(present) if present else df


def apply_layout(df: DataFrame, layout: str) -> DataFrame:
    """Rename a training file's columns by position into `layout`'s names
    (for files whose header names differ) and cast them to its types; text
    that is no such value becomes null."""
    target, _ = schemas.LAYOUTS[layout] if layout in schemas.LAYOUTS else (None, None)
    if target is None:
        raise ValueError(f"unknown layout {layout!r}; expected one of {sorted(schemas.LAYOUTS)}")
    if len(df.columns) != len(target.fields):
        raise ValueError(f"layout {layout!r} has {len(target.fields)} columns, the data has {len(df.columns)}")
    renamed = df.toDF(*target.fieldNames())
    return renamed.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in target.fields])


def add_lookup_key(df: DataFrame, mode: str = "strict", artist: str = "artist_name", title: str = "title") -> DataFrame:
    """Add `key`, the normalised `<artist>_<title>` used to look songs up."""
    return df.withColumn("key", names.lookup_key(artist, title, mode))


def drop_incomplete_rows(df: DataFrame, cols=None) -> DataFrame:
    """Drop rows holding a null (or NaN) in any of `cols` (all by default)."""
    return df.na.drop(how="any", subset=list(cols) if cols else None)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of each whole row; nulls compare equal."""
    return df.distinct()

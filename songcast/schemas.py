"""Schemas, column orders and serving defaults shared by every job.

Raw tables arrive as text exactly as split from delimited lines, so every
numeric field is a string until `songcast.functions.parsing` turns it into
a double or a 32-bit int. Written tables (merged songs, training sets,
feature store) use the explicit schemas below when read back, never schema
inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The six song-level features, in the order used by the training table and
# by the model's feature vector.
FEATURES = [
    "artist_familiarity",
    "artist_hotness",
    "duration",
    "loudness",
    "song_hotness",
    "tempo",
]

# The seven model inputs: the six features, then the mean price.
MODEL_INPUTS = FEATURES + ["mean_price"]

# Candidate features for correlation and ablation studies: the model inputs
# plus the two engagement counts.
CANDIDATES = MODEL_INPUTS + ["jam_count", "taste_count"]

# Artist means are stored in a different order from the song features.
AVERAGE_ORDER = [
    "tempo",
    "song_hotness",
    "artist_hotness",
    "loudness",
    "duration",
    "artist_familiarity",
]
AVERAGE_COLUMNS = [f"avg_{c}" for c in AVERAGE_ORDER]

# Fallback values used when serving a request whose store row is missing or
# has gaps; the download count default becomes the label of unknown songs.
SERVING_DEFAULTS = {
    "artist_familiarity": 0.56,
    "artist_hotness": 0.377,
    "duration": 246.57,
    "loudness": -9.95,
    "song_hotness": 0.328,
    "tempo": 124.34,
    "mean_price": 1.26,
    "downloads": 7296,
}


def _strings(names):
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


SONG_INFO = _strings(
    [
        "track_id",
        "artist_id",
        "song_id",
        "artist_name",
        "title",
        "duration",
        "loudness",
        "tempo",
        "artist_familiarity",
        "artist_hotness",
        "song_hotness",
        "year",
    ]
)

DOWNLOAD_STATS = _strings(["artist_name", "title", "mean_price", "downloads", "confidence"])

JAM_LINKS = T.StructType(
    [
        T.StructField("jam_id", T.StringType(), True),
        T.StructField("track_id", T.StringType(), True),
        T.StructField("jammed_at", T.TimestampType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
    ]
)

JAM_USERS = _strings(["jam_id", "user_id"])

PLAY_TRIPLETS = _strings(["user_id", "song_id", "play_count"])

QUERY_LINES = T.StructType(
    [
        T.StructField("query_id", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

RAW_TABLES = {
    "song_info": SONG_INFO,
    "download_stats": DOWNLOAD_STATS,
    "jam_links": JAM_LINKS,
    "jam_users": JAM_USERS,
    "play_triplets": PLAY_TRIPLETS,
    "query_lines": QUERY_LINES,
}


def _typed(spec):
    kinds = {
        "string": T.StringType(),
        "double": T.DoubleType(),
        "int": T.IntegerType(),
        "bigint": T.LongType(),
    }
    return T.StructType([T.StructField(n, kinds[k], True) for n, k in spec])


_SIX_DOUBLES = [(c, "double") for c in FEATURES]

# Artist means: artist id then six means in stored order.
ARTIST_AVERAGES = _typed([("artist_id", "string")] + [(c, "double") for c in AVERAGE_COLUMNS])

# The 17-field merged song table.
MERGED_SONGS = _typed(
    [
        ("artist_id", "string"),
        ("artist_name", "string"),
        ("title", "string"),
        ("track_id", "string"),
        ("song_id", "string"),
    ]
    + _SIX_DOUBLES
    + [(c, "double") for c in AVERAGE_COLUMNS]
)

# The 15-field training table.
TRAINING_TABLE = _typed(
    [
        ("artist_name", "string"),
        ("title", "string"),
        ("track_id", "string"),
        ("song_id", "string"),
    ]
    + _SIX_DOUBLES
    + [
        ("mean_price", "double"),
        ("downloads", "int"),
        ("confidence", "string"),
        ("jam_count", "bigint"),
        ("taste_count", "bigint"),
    ]
)

# The strict inner-join training set (layout with the price first).
INNER13 = _typed(
    [
        ("song_id", "string"),
        ("taste_count", "bigint"),
        ("jam_count", "bigint"),
        ("track_id", "string"),
        ("mean_price", "double"),
        ("downloads", "int"),
        ("confidence", "string"),
    ]
    + _SIX_DOUBLES
)

# The left-join training set of numeric columns only.
NUMERIC11 = _typed(
    _SIX_DOUBLES
    + [
        ("mean_price", "double"),
        ("downloads", "int"),
        ("confidence", "string"),
        ("jam_count", "bigint"),
        ("taste_count", "bigint"),
    ]
)

# The serving store: a lookup key, seven inputs and the download count.
FEATURE_STORE = _typed(
    [("key", "string")] + _SIX_DOUBLES + [("mean_price", "double"), ("downloads", "int")]
)

# Training-file layouts: the schema of the written file and the order of
# the feature vector built from it.
LAYOUTS = {
    "inner13": (INNER13, ["mean_price"] + FEATURES),
    "numeric11": (NUMERIC11, MODEL_INPUTS),
    "named15": (TRAINING_TABLE, MODEL_INPUTS),
    "keyed9": (FEATURE_STORE, MODEL_INPUTS),
}

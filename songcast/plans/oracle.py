"""Reference SQL (DuckDB dialect) stating what the exact queries return.

Each constant is a self-contained query over the raw tables registered as
views under their names (`song_info`, `download_stats`, `jam_links`,
`play_triplets`, `query_lines`). The tests run them in DuckDB and compare
with the Spark jobs. They are specifications, not the implementation: the
jobs themselves are DataFrame plans in `build`, `reports` and `serving`.
Queries whose result depends on a model, a hash draw or an approximation
have no entry.
"""

from __future__ import annotations

FEATURES = ["artist_familiarity", "artist_hotness", "duration", "loudness", "song_hotness", "tempo"]
MODEL_INPUTS = FEATURES + ["mean_price"]
CANDIDATES = MODEL_INPUTS + ["jam_count", "taste_count"]
AVERAGE_ORDER = ["tempo", "song_hotness", "artist_hotness", "loudness", "duration", "artist_familiarity"]


def _num(x: str) -> str:
    t = f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({x}, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
        f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def _int(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END)"


def _basic(x: str) -> str:
    return f"regexp_replace(lower({x}), '[ \\t\\n\\r\\f\\v,;]', '', 'g')"


def _strict(x: str) -> str:
    return f"nullif(regexp_replace(lower({x}), '[ \\t\\n\\r\\f\\v\\pP]', '', 'g'), '')"


def _connectors(x: str) -> str:
    out = x
    for _ in range(3):
        out = f"regexp_replace({out}, '(^|[^\\pL\\pN])(?i:and|feat|vs)([^\\pL\\pN]|$)', '\\1\\2', 'g')"
    return _strict(out)


_NORMALISE = {"basic": _basic, "strict": _strict, "connectors": _connectors}


def _pearson(x: str, y: str) -> str:
    return f"(regr_sxy({y}, {x}) / nullif(sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})), 0))"


PARSED_SONGS_CTE = (
    "parsed AS (SELECT track_id, artist_id, song_id, artist_name, title, "
    + ", ".join(f"{_num(c)} AS {c}" for c in ["duration", "loudness", "tempo"] + FEATURES[:2] + ["song_hotness"])
    + " FROM song_info)"
)

AVERAGES_CTE = (
    "averages AS (SELECT artist_id, "
    + ", ".join(f"avg({c}) AS avg_{c}" for c in AVERAGE_ORDER)
    + " FROM parsed GROUP BY artist_id)"
)

REPAIRED_CTE = (
    "repaired AS (SELECT artist_id, avg_tempo, coalesce(avg_song_hotness, avg_artist_hotness) AS avg_song_hotness, "
    "avg_artist_hotness, avg_loudness, avg_duration, coalesce(avg_artist_familiarity, 0.5) AS avg_artist_familiarity "
    "FROM averages WHERE avg_artist_hotness IS NOT NULL)"
)

_IS_PARSED = (
    f"(title IS NOT NULL AND {_num('mean_price')} IS NOT NULL AND {_int('downloads')} IS NOT NULL "
    "AND confidence IS NOT NULL)"
)
_IS_VALID = (
    f"({_IS_PARSED} AND {_num('mean_price')} > 0 AND {_int('downloads')} > 0 AND confidence <> '' "
    f"AND length({_basic('artist_name')}) > 0 AND length({_basic('title')}) > 0)"
)

VALIDITY_CTE = (
    "validity AS (SELECT artist_name, title, "
    f"{_num('mean_price')} AS mean_price, {_int('downloads')} AS downloads, confidence, "
    f"coalesce({_IS_PARSED}, false) AS is_parsed, coalesce({_IS_VALID}, false) AS is_valid FROM download_stats)"
)

VALID_PLAYS_CTE = (
    f"plays AS (SELECT user_id, song_id, {_int('play_count')} AS play_count FROM play_triplets "
    f"WHERE {_int('play_count')} IS NOT NULL)"
)

JAM_COUNTS_CTE = "jam_counts AS (SELECT track_id, count(*) AS jam_count FROM jam_links GROUP BY track_id)"
PLAY_TOTALS_CTE = (
    "play_totals AS (SELECT song_id, CAST(sum(play_count) AS BIGINT) AS taste_count FROM plays GROUP BY song_id)"
)


def _merged_cte(mode: str) -> str:
    n = _NORMALISE[mode]
    return (
        "merged AS (SELECT p.artist_id, "
        f"{n('p.artist_name')} AS artist_name, {n('p.title')} AS title, p.track_id, p.song_id, "
        + ", ".join(f"p.{c}" for c in FEATURES)
        + ", "
        + ", ".join(f"r.avg_{c}" for c in AVERAGE_ORDER)
        + " FROM parsed p JOIN repaired r ON p.artist_id = r.artist_id)"
    )


def _sales_cte(mode: str) -> str:
    n = _NORMALISE[mode]
    return (
        f"sales AS (SELECT {n('artist_name')} AS artist_name, {n('title')} AS title, mean_price, downloads, "
        "confidence FROM validity WHERE is_valid)"
    )


def _training_sql(mode: str) -> str:
    return (
        "WITH "
        + ", ".join(
            [PARSED_SONGS_CTE, AVERAGES_CTE, REPAIRED_CTE, _merged_cte(mode), VALIDITY_CTE, _sales_cte(mode),
             VALID_PLAYS_CTE, JAM_COUNTS_CTE, PLAY_TOTALS_CTE]
        )
        + " SELECT s.artist_name, s.title, m.track_id, m.song_id, "
        + ", ".join(f"coalesce(m.{c}, m.avg_{c}) AS {c}" for c in FEATURES)
        + ", s.mean_price, s.downloads, s.confidence, coalesce(j.jam_count, 0) AS jam_count, "
        "coalesce(t.taste_count, 0) AS taste_count "
        "FROM merged m JOIN sales s ON m.artist_name = s.artist_name AND m.title = s.title "
        "LEFT JOIN jam_counts j ON m.track_id = j.track_id LEFT JOIN play_totals t ON m.song_id = t.song_id"
    )


TRAINING_TABLE_SQL = _training_sql("basic")
TRAINING_TABLE_STRICT_SQL = _training_sql("strict")
TRAINING_TABLE_CONNECTORS_SQL = _training_sql("connectors")

PARSED_SONG_INFO_SQL = (
    f"WITH {PARSED_SONGS_CTE} SELECT track_id, artist_id, song_id, artist_name, title, "
    "duration, loudness, tempo, artist_familiarity, artist_hotness, song_hotness FROM parsed"
)

SONG_NAME_KEYS_SQL = "SELECT track_id, " + ", ".join(
    f"{_NORMALISE[m]('artist_name')} AS artist_{m}, {_NORMALISE[m]('title')} AS title_{m}"
    for m in ("basic", "strict", "connectors")
) + " FROM song_info"

DOWNLOAD_VALIDITY_SQL = f"WITH {VALIDITY_CTE} SELECT * FROM validity"

VALID_DOWNLOADS_SQL = f"WITH {VALIDITY_CTE}, {_sales_cte('basic')} SELECT * FROM sales"

VALID_PLAY_TRIPLETS_SQL = f"WITH {VALID_PLAYS_CTE} SELECT * FROM plays"

PARSED_QUERY_LINES_SQL = (
    "WITH parts AS (SELECT query_id, string_split(line, ';')[1] AS artist_name, "
    "string_split(line, ';')[2] AS title FROM query_lines) "
    f"SELECT query_id, artist_name, title, {_strict('artist_name')} || '_' || {_strict('title')} AS key FROM parts"
)

ARTIST_FEATURE_AVERAGES_SQL = f"WITH {PARSED_SONGS_CTE}, {AVERAGES_CTE} SELECT * FROM averages"

REPAIRED_ARTIST_AVERAGES_SQL = f"WITH {PARSED_SONGS_CTE}, {AVERAGES_CTE}, {REPAIRED_CTE} SELECT * FROM repaired"

MERGED_SONGS_SQL = f"WITH {PARSED_SONGS_CTE}, {AVERAGES_CTE}, {REPAIRED_CTE}, {_merged_cte('basic')} SELECT * FROM merged"

REPAIRED_SONG_FEATURES_SQL = (
    f"WITH {PARSED_SONGS_CTE}, {AVERAGES_CTE}, {REPAIRED_CTE}, {_merged_cte('basic')} "
    "SELECT track_id, song_id, artist_id, "
    + ", ".join(f"coalesce({c}, avg_{c}) AS {c}" for c in FEATURES)
    + " FROM merged"
)

JAM_COUNTS_SQL = f"WITH {JAM_COUNTS_CTE} SELECT * FROM jam_counts"

PLAY_TOTALS_SQL = f"WITH {VALID_PLAYS_CTE}, {PLAY_TOTALS_CTE} SELECT * FROM play_totals"

_COMPLETE_PAIRS = (
    f"WITH {PARSED_SONGS_CTE}, {VALIDITY_CTE}, {_sales_cte('basic')}, {VALID_PLAYS_CTE}, {JAM_COUNTS_CTE}, "
    f"{PLAY_TOTALS_CTE}, pairs AS (SELECT p.track_id, p.song_id, "
    + ", ".join(f"p.{c}" for c in FEATURES)
    + ", s.mean_price, s.downloads, s.confidence FROM parsed p JOIN sales s "
    f"ON {_basic('p.artist_name')} = s.artist_name AND {_basic('p.title')} = s.title WHERE "
    + " AND ".join(f"p.{c} IS NOT NULL" for c in FEATURES)
    + ") "
)

INNER_JOIN_DATASET_SQL = (
    _COMPLETE_PAIRS
    + "SELECT p.song_id, t.taste_count, j.jam_count, p.track_id, p.mean_price, p.downloads, p.confidence, "
    + ", ".join(f"p.{c}" for c in FEATURES)
    + " FROM pairs p JOIN jam_counts j ON p.track_id = j.track_id JOIN play_totals t ON p.song_id = t.song_id"
)

LEFT_JOIN_DATASET_SQL = (
    _COMPLETE_PAIRS
    + "SELECT "
    + ", ".join(f"p.{c}" for c in FEATURES)
    + ", p.mean_price, p.downloads, p.confidence, coalesce(j.jam_count, 0) AS jam_count, "
    "coalesce(t.taste_count, 0) AS taste_count FROM pairs p LEFT JOIN jam_counts j ON p.track_id = j.track_id "
    "LEFT JOIN play_totals t ON p.song_id = t.song_id"
)


def _examples_sql(source_sql: str, order: list[str]) -> str:
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in _columns_of(source_sql))
    return (
        f"WITH src AS ({source_sql}), d AS (SELECT DISTINCT * FROM src) "
        f"SELECT downloads AS label, [" + ", ".join(f"CAST({c} AS DOUBLE)" for c in order)
        + f"] AS features FROM d WHERE {not_null}"
    )


_TRAINING_COLUMNS = ["artist_name", "title", "track_id", "song_id"] + FEATURES + [
    "mean_price", "downloads", "confidence", "jam_count", "taste_count"]
_INNER13_COLUMNS = ["song_id", "taste_count", "jam_count", "track_id", "mean_price", "downloads", "confidence"] + FEATURES
_NUMERIC11_COLUMNS = FEATURES + ["mean_price", "downloads", "confidence", "jam_count", "taste_count"]


def _columns_of(source_sql: str) -> list[str]:
    if source_sql is INNER_JOIN_DATASET_SQL:
        return _INNER13_COLUMNS
    if source_sql is LEFT_JOIN_DATASET_SQL:
        return _NUMERIC11_COLUMNS
    return _TRAINING_COLUMNS


TRAINING_EXAMPLES_SQL = _examples_sql(TRAINING_TABLE_SQL, MODEL_INPUTS)
TRAINING_EXAMPLES_INNER13_SQL = _examples_sql(INNER_JOIN_DATASET_SQL, ["mean_price"] + FEATURES)
TRAINING_EXAMPLES_NUMERIC11_SQL = _examples_sql(LEFT_JOIN_DATASET_SQL, MODEL_INPUTS)

_STORE_CTE = (
    f"training AS ({TRAINING_TABLE_SQL}), store AS (SELECT DISTINCT "
    f"{_strict('artist_name')} || '_' || {_strict('title')} AS key, "
    + ", ".join(MODEL_INPUTS)
    + ", downloads FROM training)"
)

FEATURE_STORE_SQL = f"WITH {_STORE_CTE} SELECT * FROM store"

_LOOKUP_CTE = (
    _STORE_CTE
    + ", parts AS (SELECT query_id, string_split(line, ';')[1] AS a, string_split(line, ';')[2] AS t FROM query_lines), "
    f"requests AS (SELECT query_id, {_strict('a')} || '_' || {_strict('t')} AS key FROM parts), "
    "lookup AS (SELECT r.query_id, r.key, s.key IS NOT NULL AS matched, "
    + ", ".join(f"s.{c}" for c in MODEL_INPUTS)
    + ", s.downloads FROM requests r LEFT JOIN store s ON r.key = s.key)"
)

FEATURE_LOOKUP_SQL = f"WITH {_LOOKUP_CTE} SELECT * FROM lookup"

_DEFAULTS = {
    "artist_familiarity": "0.56",
    "artist_hotness": "0.377",
    "duration": "246.57",
    "loudness": "-9.95",
    "song_hotness": "0.328",
    "tempo": "124.34",
    "mean_price": "1.26",
}

PREDICTION_EXAMPLES_SQL = (
    f"WITH {_LOOKUP_CTE} SELECT query_id, key, matched, coalesce(downloads, 7296) AS label, ["
    + ", ".join(f"coalesce({c}, CAST({v} AS DOUBLE))" for c, v in _DEFAULTS.items())
    + "] AS features FROM lookup"
)

DISTINCT_LOOKUP_ROWS_SQL = (
    f"WITH ex AS ({PREDICTION_EXAMPLES_SQL}) SELECT DISTINCT key, label, features FROM ex"
)

FILLED_DEFAULT_COUNTS_SQL = f"WITH {_LOOKUP_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS value_name, count(*) FILTER (WHERE matched AND {c} IS NULL) AS matched_filled, "
    f"count(*) FILTER (WHERE NOT matched) AS unmatched_filled FROM lookup"
    for c in MODEL_INPUTS + ["downloads"]
)


def _quality(name: str, bad: str, source: str | None = None) -> str:
    src = source or name
    return (
        f"SELECT '{name}' AS table_name, count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) "
        f"AS repeated_rows, count(*) FILTER (WHERE {bad}) AS bad_rows FROM {src}"
    )


RAW_INPUT_QUALITY_SQL = " UNION ALL ".join(
    [
        _quality("song_info", " OR ".join(f"{_num(c)} IS NULL" for c in FEATURES)),
        _quality("download_stats", f"NOT coalesce({_IS_VALID}, false)"),
        _quality("jam_links", "jammed_at IS NULL OR length(regexp_replace(track_id, '^\\s+|\\s+$', '', 'g')) = 0"),
        _quality("play_triplets", f"{_int('play_count')} IS NULL"),
        _quality(
            "query_lines",
            f"({_strict("string_split(line, ';')[1]")} || '_' || {_strict("string_split(line, ';')[2]")}) IS NULL",
        ),
    ]
)

CONFLICTING_TRACK_ROWS_SQL = (
    "WITH v AS (SELECT track_id, count(*) AS copies FROM song_info GROUP BY ALL_COLUMNS) "
    "SELECT track_id, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS versions FROM v "
    "GROUP BY track_id HAVING count(*) >= 2"
).replace(
    "GROUP BY ALL_COLUMNS",
    "GROUP BY track_id, artist_id, song_id, artist_name, title, duration, loudness, tempo, "
    "artist_familiarity, artist_hotness, song_hotness, year",
)

MISSING_VALUE_PROFILE_SQL = (
    f"WITH {PARSED_SONGS_CTE}, per_artist AS (SELECT artist_id, count(*) AS n, "
    + ", ".join(f"count({c}) AS p_{c}" for c in FEATURES)
    + " FROM parsed GROUP BY artist_id) "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, "
        f"CAST(coalesce(sum(n) - sum(p_{c}), 0) AS BIGINT) AS missing_rows, count(*) AS artists, "
        f"count(*) FILTER (WHERE p_{c} = 0) AS artists_without_value FROM per_artist"
        for c in FEATURES
    )
)

ARTISTS_WITHOUT_VALUES_SQL = (
    f"WITH {PARSED_SONGS_CTE}, per_artist AS (SELECT artist_id, count(*) AS n, "
    + ", ".join(f"count({c}) AS p_{c}" for c in FEATURES)
    + " FROM parsed GROUP BY artist_id) "
    + " UNION ALL ".join(
        f"SELECT artist_id, '{c}' AS feature, n AS rows FROM per_artist WHERE p_{c} = 0" for c in FEATURES
    )
)

HOTNESS_CORRELATION_SQL = (
    f"WITH {PARSED_SONGS_CTE} SELECT {_pearson('song_hotness', 'artist_hotness')} AS r, "
    "regr_count(artist_hotness, song_hotness) AS rows FROM parsed"
)

IMPUTATION_PROFILE_SQL = (
    f"WITH {PARSED_SONGS_CTE}, {AVERAGES_CTE}, {REPAIRED_CTE}, {_merged_cte('basic')} "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, count(*) FILTER (WHERE {c} IS NOT NULL) AS own, "
        f"count(*) FILTER (WHERE {c} IS NULL AND avg_{c} IS NOT NULL) AS from_artist, "
        f"count(*) FILTER (WHERE {c} IS NULL AND avg_{c} IS NULL) AS missing FROM merged"
        for c in FEATURES
    )
)

NORMALISATION_COLLISIONS_SQL = (
    f"WITH k AS (SELECT {_strict('artist_name')} || '_' || {_strict('title')} AS key, song_id, artist_name, title "
    "FROM song_info) SELECT key, count(DISTINCT song_id) AS songs, count(DISTINCT artist_name) AS artist_spellings, "
    "count(DISTINCT title) AS title_spellings FROM k WHERE key IS NOT NULL GROUP BY key "
    "HAVING count(DISTINCT song_id) >= 2"
)

ARTIST_ENGAGEMENT_SUMMARY_SQL = (
    f"WITH {VALID_PLAYS_CTE}, {JAM_COUNTS_CTE}, {PLAY_TOTALS_CTE}, "
    "artists AS (SELECT DISTINCT artist_id FROM song_info), "
    "tr AS (SELECT t.artist_id, count(*) AS tracks, CAST(coalesce(sum(j.jam_count), 0) AS BIGINT) AS jams "
    "FROM (SELECT DISTINCT artist_id, track_id FROM song_info) t LEFT JOIN jam_counts j ON t.track_id = j.track_id "
    "GROUP BY t.artist_id), "
    "so AS (SELECT s.artist_id, count(*) AS songs, CAST(coalesce(sum(p.taste_count), 0) AS BIGINT) AS plays "
    "FROM (SELECT DISTINCT artist_id, song_id FROM song_info) s LEFT JOIN play_totals p ON s.song_id = p.song_id "
    "GROUP BY s.artist_id) "
    "SELECT a.artist_id, coalesce(tr.tracks, 0) AS tracks, coalesce(so.songs, 0) AS songs, "
    "coalesce(tr.jams, 0) AS jams, coalesce(so.plays, 0) AS plays FROM artists a "
    "LEFT JOIN tr ON a.artist_id = tr.artist_id LEFT JOIN so ON a.artist_id = so.artist_id"
)

LISTENERS_PER_SONG_SQL = (
    f"WITH {VALID_PLAYS_CTE} SELECT song_id, count(DISTINCT user_id) AS listeners, count(*) AS play_rows, "
    "CAST(sum(play_count) AS BIGINT) AS plays FROM plays GROUP BY song_id"
)


def _match_rates(mode: str) -> str:
    n = _NORMALISE[mode]
    return (
        f"(WITH songs AS (SELECT {n('p.artist_name')} AS a, {n('p.title')} AS t FROM parsed p "
        "WHERE p.artist_id IN (SELECT artist_id FROM repaired)), "
        f"sales AS (SELECT {n('artist_name')} AS a, {n('title')} AS t FROM validity WHERE is_valid), "
        "sk AS (SELECT a, t, count(*) AS ns FROM songs WHERE a IS NOT NULL AND t IS NOT NULL GROUP BY a, t), "
        "dk AS (SELECT a, t, count(*) AS nd FROM sales WHERE a IS NOT NULL AND t IS NOT NULL GROUP BY a, t) "
        f"SELECT '{mode}' AS mode, (SELECT count(*) FROM sales) AS valid_sales, "
        "CAST(coalesce(sum(nd), 0) AS BIGINT) AS matched_sales, CAST(coalesce(sum(ns), 0) AS BIGINT) AS matched_songs, "
        "CAST(coalesce(sum(ns * nd), 0) AS BIGINT) AS pairs FROM sk JOIN dk USING (a, t))"
    )


NAME_MATCH_RATES_SQL = (
    f"WITH {PARSED_SONGS_CTE}, {AVERAGES_CTE}, {REPAIRED_CTE}, {VALIDITY_CTE} "
    + " UNION ALL ".join(f"SELECT * FROM {_match_rates(m)}" for m in ("basic", "strict", "connectors"))
)

UNLINKED_DOWNLOADS_SQL = (
    f"WITH {VALIDITY_CTE}, keys AS (SELECT DISTINCT {_strict('artist_name')} AS a, {_strict('title')} AS t "
    "FROM song_info) SELECT v.artist_name, v.title, v.mean_price, v.downloads FROM validity v WHERE v.is_valid "
    f"AND NOT EXISTS (SELECT 1 FROM keys k WHERE k.a = {_strict('v.artist_name')} AND k.t = {_strict('v.title')})"
)

COVERAGE_FUNNEL_SQL = (
    "WITH cat AS (SELECT count(DISTINCT track_id) AS n FROM song_info), steps AS ("
    f"SELECT 1 AS step, 'all_inner' AS strategy, count(*) AS rows, count(DISTINCT track_id) AS tracks FROM ({INNER_JOIN_DATASET_SQL}) "
    f"UNION ALL SELECT 2, 'left_joins', count(*), count(DISTINCT track_id) FROM ({_COMPLETE_PAIRS} SELECT * FROM pairs) "
    f"UNION ALL SELECT 3, 'imputed_basic', count(*), count(DISTINCT track_id) FROM ({TRAINING_TABLE_SQL}) "
    f"UNION ALL SELECT 4, 'imputed_strict', count(*), count(DISTINCT track_id) FROM ({TRAINING_TABLE_STRICT_SQL}) "
    f"UNION ALL SELECT 5, 'imputed_connectors', count(*), count(DISTINCT track_id) FROM ({TRAINING_TABLE_CONNECTORS_SQL})) "
    "SELECT CAST(step AS INTEGER) AS step, strategy, rows, tracks, "
    "CAST(tracks AS DOUBLE) / nullif(cat.n, 0) AS catalogue_share FROM steps, cat"
)

FEATURE_MEANS_SQL = (
    f"WITH training AS ({TRAINING_TABLE_SQL}) SELECT "
    + ", ".join(f"avg(CAST({c} AS DOUBLE)) AS {c}" for c in MODEL_INPUTS + ["downloads", "jam_count", "taste_count"])
    + " FROM training"
)


def _correlations(cols: list[str], source: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS feature, {_pearson(f'CAST({c} AS DOUBLE)', 'CAST(downloads AS DOUBLE)')} AS r, "
        f"regr_count(CAST(downloads AS DOUBLE), CAST({c} AS DOUBLE)) AS rows FROM {source}"
        for c in cols
    )


FEATURE_CORRELATIONS_SQL = f"WITH training AS ({TRAINING_TABLE_SQL}) " + _correlations(CANDIDATES, "training")

CORRELATED_FEATURE_SELECTION_SQL = (
    f"WITH training AS ({TRAINING_TABLE_SQL}), c AS ({_correlations(MODEL_INPUTS, 'training')}) "
    "SELECT feature, r FROM c WHERE r IS NOT NULL AND abs(r) >= 0.5"
)

COUNT_FILL_CORRELATION_EFFECT_SQL = (
    f"WITH {VALID_PLAYS_CTE}, {JAM_COUNTS_CTE}, {PLAY_TOTALS_CTE}, training AS ({TRAINING_TABLE_SQL}), "
    "marked AS (SELECT t.*, t.track_id IN (SELECT track_id FROM jam_counts) AS jm, "
    "t.song_id IN (SELECT song_id FROM play_totals) AS tm FROM training t) "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS count_name, {_pearson(f'CAST({c} AS DOUBLE)', 'CAST(downloads AS DOUBLE)')} AS r_zero_filled, "
        f"regr_count(CAST(downloads AS DOUBLE), CAST({c} AS DOUBLE)) AS rows_zero_filled, "
        f"{_pearson(f'CAST(CASE WHEN {m} THEN {c} END AS DOUBLE)', 'CAST(downloads AS DOUBLE)')} AS r_matched, "
        f"regr_count(CAST(downloads AS DOUBLE), CAST(CASE WHEN {m} THEN {c} END AS DOUBLE)) AS rows_matched FROM marked"
        for c, m in (("jam_count", "jm"), ("taste_count", "tm"))
    )
)

INCOMPLETE_TRAINING_ROWS_SQL = (
    f"WITH training AS ({TRAINING_TABLE_SQL}), m AS (SELECT artist_name, title, track_id, song_id, "
    "list_filter([" + ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in FEATURES)
    + "], lambda x: x IS NOT NULL) AS missing FROM training) SELECT * FROM m WHERE len(missing) > 0"
)

AMBIGUOUS_STORE_KEYS_SQL = (
    f"WITH {_STORE_CTE} SELECT key, count(*) AS store_rows, min(downloads) AS min_downloads, "
    "max(downloads) AS max_downloads FROM store WHERE key IS NOT NULL GROUP BY key HAVING count(*) >= 2"
)

STAGE_ROW_COUNTS_SQL = (
    f"WITH {_LOOKUP_CTE}, {PARSED_SONGS_CTE}, {AVERAGES_CTE}, {REPAIRED_CTE}, {_merged_cte('basic')}, "
    f"{VALIDITY_CTE}, {_sales_cte('basic')} "
    "SELECT 'catalogue_rows' AS stage, (SELECT count(*) FROM song_info) AS rows "
    "UNION ALL SELECT 'merged_songs', (SELECT count(*) FROM merged) "
    "UNION ALL SELECT 'valid_downloads', (SELECT count(*) FROM sales) "
    "UNION ALL SELECT 'training_table', (SELECT count(*) FROM training) "
    "UNION ALL SELECT 'feature_store', (SELECT count(*) FROM store) "
    "UNION ALL SELECT 'lookup_rows', (SELECT count(*) FROM lookup) "
    "UNION ALL SELECT 'unmatched_lookup_rows', (SELECT count(*) FROM lookup WHERE NOT matched)"
)

STREAMING_DAILY_TRACK_JAMS_SQL = (
    "SELECT track_id, CAST(timezone('UTC', jammed_at) AS DATE) AS day, count(DISTINCT jam_id) AS jams "
    "FROM jam_links WHERE jammed_at IS NOT NULL GROUP BY 1, 2"
)

ARTIST_DOWNLOAD_SUMMARY_SQL = (
    f"WITH training AS ({TRAINING_TABLE_SQL}), valid AS ({VALID_DOWNLOADS_SQL}), "
    "linked AS (SELECT artist_name, count(DISTINCT track_id) AS tracks, count(DISTINCT song_id) AS songs "
    "FROM training GROUP BY artist_name), totals AS (SELECT artist_name, count(*) AS rows, "
    "CAST(sum(downloads) AS BIGINT) AS total_downloads, avg(mean_price) AS avg_price FROM valid "
    "WHERE (artist_name, title) IN (SELECT artist_name, title FROM training) GROUP BY artist_name) "
    "SELECT artist_name, rows, tracks, songs, total_downloads, avg_price FROM totals JOIN linked USING (artist_name)"
)

JAM_ARRIVAL_DELAY_PROFILE_SQL = (
    "WITH d AS (SELECT CAST(ceil((epoch_us(arrived_at) - epoch_us(jammed_at)) / 86400000000) AS INTEGER) AS delay_days "
    "FROM jam_links WHERE jammed_at IS NOT NULL), c AS (SELECT delay_days, count(*) AS rows FROM d GROUP BY delay_days) "
    "SELECT delay_days, rows, rows / sum(rows) OVER () AS share, "
    "sum(rows) OVER (ORDER BY delay_days ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / sum(rows) OVER () "
    "AS cumulative_share FROM c"
)

ORACLE_SQL = {
    "parsed_song_info": PARSED_SONG_INFO_SQL,
    "song_name_keys": SONG_NAME_KEYS_SQL,
    "download_validity": DOWNLOAD_VALIDITY_SQL,
    "valid_downloads": VALID_DOWNLOADS_SQL,
    "valid_play_triplets": VALID_PLAY_TRIPLETS_SQL,
    "parsed_query_lines": PARSED_QUERY_LINES_SQL,
    "artist_feature_averages": ARTIST_FEATURE_AVERAGES_SQL,
    "repaired_artist_averages": REPAIRED_ARTIST_AVERAGES_SQL,
    "merged_songs": MERGED_SONGS_SQL,
    "repaired_song_features": REPAIRED_SONG_FEATURES_SQL,
    "jam_counts": JAM_COUNTS_SQL,
    "play_totals": PLAY_TOTALS_SQL,
    "training_table": TRAINING_TABLE_SQL,
    "training_table_strict": TRAINING_TABLE_STRICT_SQL,
    "training_table_connectors": TRAINING_TABLE_CONNECTORS_SQL,
    "inner_join_dataset": INNER_JOIN_DATASET_SQL,
    "left_join_dataset": LEFT_JOIN_DATASET_SQL,
    "training_examples": TRAINING_EXAMPLES_SQL,
    "training_examples_inner13": TRAINING_EXAMPLES_INNER13_SQL,
    "training_examples_numeric11": TRAINING_EXAMPLES_NUMERIC11_SQL,
    "feature_store": FEATURE_STORE_SQL,
    "raw_input_quality": RAW_INPUT_QUALITY_SQL,
    "conflicting_track_rows": CONFLICTING_TRACK_ROWS_SQL,
    "missing_value_profile": MISSING_VALUE_PROFILE_SQL,
    "artists_without_values": ARTISTS_WITHOUT_VALUES_SQL,
    "hotness_correlation": HOTNESS_CORRELATION_SQL,
    "imputation_profile": IMPUTATION_PROFILE_SQL,
    "normalisation_collisions": NORMALISATION_COLLISIONS_SQL,
    "artist_engagement_summary": ARTIST_ENGAGEMENT_SUMMARY_SQL,
    "listeners_per_song": LISTENERS_PER_SONG_SQL,
    "name_match_rates": NAME_MATCH_RATES_SQL,
    "unlinked_downloads": UNLINKED_DOWNLOADS_SQL,
    "coverage_funnel": COVERAGE_FUNNEL_SQL,
    "feature_means": FEATURE_MEANS_SQL,
    "feature_correlations": FEATURE_CORRELATIONS_SQL,
    "correlated_feature_selection": CORRELATED_FEATURE_SELECTION_SQL,
    "count_fill_correlation_effect": COUNT_FILL_CORRELATION_EFFECT_SQL,
    "incomplete_training_rows": INCOMPLETE_TRAINING_ROWS_SQL,
    "ambiguous_store_keys": AMBIGUOUS_STORE_KEYS_SQL,
    "stage_row_counts": STAGE_ROW_COUNTS_SQL,
    "artist_download_summary": ARTIST_DOWNLOAD_SUMMARY_SQL,
    "jam_arrival_delay_profile": JAM_ARRIVAL_DELAY_PROFILE_SQL,
}

ORACLE_SQL["jamming_users_per_track"] = """
SELECT j.track_id, count(DISTINCT u.user_id) AS users, count(DISTINCT j.jam_id) AS jams,
       count(DISTINCT CASE WHEN u.user_id IS NULL THEN j.jam_id END) AS unknown_jams
FROM jam_links j LEFT JOIN jam_users u ON u.jam_id = j.jam_id
GROUP BY j.track_id
"""


def _words(x: str) -> str:
    pieces = f"list_transform(regexp_split_to_array({x}, '[\\s\\v\\p{{Z}}\\x{{85}}]+'), lambda w: {_strict('w')})"
    return f"list_distinct(list_filter({pieces}, lambda w: w IS NOT NULL AND w NOT IN ('and', 'feat', 'vs')))"


def _shared(a: str, b: str) -> str:
    return (
        f"coalesce(len(list_intersect({a}, {b}))::DOUBLE / nullif(len(list_distinct(list_concat({a}, {b}))), 0), 0)"
    )


ORACLE_SQL["suggested_sale_links"] = f"""
WITH unlinked AS ({ORACLE_SQL["unlinked_downloads"]}),
sales AS (
    SELECT DISTINCT artist_name, title, {_words("artist_name")} AS a, {_words("title")} AS t FROM unlinked
),
songs AS (
    SELECT DISTINCT artist_name, title, {_words("artist_name")} AS a, {_words("title")} AS t
    FROM song_info WHERE title IS NOT NULL
),
pairs AS (
    SELECT s.artist_name AS sale_artist, s.title AS sale_title, g.artist_name AS song_artist, g.title AS song_title,
           {_shared("s.a", "g.a")} AS artist_similarity, {_shared("s.t", "g.t")} AS title_similarity
    FROM sales s, songs g
)
SELECT * FROM pairs WHERE artist_similarity > 0.5 AND title_similarity > 0.5
"""

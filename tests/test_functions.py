"""Column functions on hand-written rows, including odd ones."""

import pytest
from pyspark.sql import functions as F

from songcast.functions import names
from songcast.functions.parsing import parse_double, parse_int
from songcast.operators import cleaning

# Made-up artist names and titles: (raw, basic, strict, connectors).
NAME_CASES = [
    ("AC/DC", "ac/dc", "acdc", "acdc"),
    ("Ke$ha + Co.", "ke$ha+co.", "ke$ha+co", "ke$ha+co"),
    ("A_B & C", "a_b&c", "abc", "abc"),
    ("Beyoncé’s «Hit»", "beyoncé’s«hit»", "beyoncéshit", "beyoncéshit"),
    ("Sandy and The Band feat. X vs Y", "sandyandthebandfeat.xvsy", "sandyandthebandfeatxvsy", "sandythebandxy"),
    ("!!!", "!!!", None, None),
    ("A B", "a b", "a b", "a b"),
    ("AND Feat VS", "andfeatvs", "andfeatvs", None),
    ("Band;Name,\tX", "bandnamex", "bandnamex", "bandnamex"),
    (None, None, None, None),
]


def test_three_name_modes(spark):
    df = spark.createDataFrame([(c[0],) for c in NAME_CASES], "x string")
    got = df.select(names.basic("x"), names.strict("x"), names.connectors("x")).collect()
    assert [tuple(r) for r in got] == [c[1:] for c in NAME_CASES]


def test_basic_and_strict_are_idempotent(spark):
    df = spark.createDataFrame([(c[0],) for c in NAME_CASES], "x string")
    for fn in (names.basic, names.strict):
        once = df.select(fn("x").alias("y"))
        twice = once.select(fn("y").alias("y"))
        assert once.collect() == twice.collect()


def test_lookup_key_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([("A", "B"), ("!!!", "B"), ("A", None)], "a string, t string")
    got = [r[0] for r in df.select(names.lookup_key("a", "t")).collect()]
    assert got == ["a_b", None, None]


NUM_CASES = [
    ("241.5", 241.5), (" 241.5", 241.5), ("2.4e2", 240.0), ("0", 0.0), ("-3", -3.0), ("+1.5", 1.5),
    ("NA", None), ("", None), ("nan", None), ("NaN", None), ("Infinity", None), ("-inf", None),
    ("120,5", None), ("junk", None), ("1e999", None), (None, None), ("1d", None), ("0x10", None),
]


def test_parse_double(spark):
    df = spark.createDataFrame([(c[0],) for c in NUM_CASES], "x string")
    assert [r[0] for r in df.select(parse_double("x")).collect()] == [c[1] for c in NUM_CASES]


INT_CASES = [
    ("40", 40), ("+40", 40), ("-3", -3), ("5.0", None), (" 12", None), ("1e3", None), ("2147483648", None),
    ("2147483647", 2147483647), ("NA", None), ("", None), ("x", None), (None, None),
]


def test_parse_int(spark):
    df = spark.createDataFrame([(c[0],) for c in INT_CASES], "x string")
    assert [r[0] for r in df.select(parse_int("x")).collect()] == [c[1] for c in INT_CASES]


# Made-up sales lines, split into fields, covering every validity rule.
SALES = [
    ("The Band", "Song One", "1.29", "500", "good", True),
    ('"Odd Al', "Song", "0.99", "7", "good", True),
    ("A", "B", "0.99", "+5", "good", True),
    ("A", "B", " 1.5 ", "5", "good", True),
    ("!!!", "B", "0.99", "5", "good", True),
    ("A", "B", "0", "5", "good", False),
    ("A", "B", "NaN", "5", "good", False),
    ("A", "B", "-0.99", "5", "good", False),
    ("A", "B", "0.99", "0", "good", False),
    ("A", "B", "0.99", "5.0", "good", False),
    ("A", "B", "0.99", " 5", "good", False),
    ("A", "B", "0.99", "2147483648", "good", False),
    (", ,", "B", "0.99", "5", "good", False),
    ("A", "B", "0.99", "5", "", False),
    ("A", "B", "0.99", "5", " ", True),
    ("A", "B", None, None, None, False),
    ("A", None, None, None, None, False),
]


def test_download_validity_rules(spark):
    df = spark.createDataFrame(
        [s[:5] for s in SALES], "artist_name string, title string, mean_price string, downloads string, confidence string"
    )
    got = [r["is_valid"] for r in cleaning.download_validity(df).collect()]
    assert got == [s[5] for s in SALES]


def test_query_line_split(spark):
    df = spark.createDataFrame(
        [(1, "Artist;Title"), (2, "Artist;Title;1.0;5;good"), (3, "Artist only"), (4, ""), (5, "A;")],
        "query_id bigint, line string",
    )
    got = {r["query_id"]: (r["artist_name"], r["title"], r["key"]) for r in cleaning.parse_query_lines(df).collect()}
    assert got[1] == ("Artist", "Title", "artist_title")
    assert got[2] == ("Artist", "Title", "artist_title")
    assert got[3] == ("Artist only", None, None)
    assert got[4] == ("", None, None)
    assert got[5] == ("A", "", None)


def test_imputation_keeps_present_values(spark):
    from songcast.operators import linking

    rows = [
        ("T1", "AR1", 0.75, 0.5, 0.0), ("T2", "AR1", 0.25, 0.5, 0.5), ("T3", "AR1", None, None, None),
        ("T4", "AR2", None, 0.375, None), ("T5", "AR3", 0.5, None, 0.5),
    ]
    df = spark.createDataFrame(rows, "track_id string, artist_id string, artist_familiarity double, "
                                     "artist_hotness double, song_hotness double")
    df = df.withColumns({c: F.lit(1.0) for c in ["duration", "loudness", "tempo"]}).withColumns(
        {"artist_name": F.lit("a"), "title": F.lit("t"), "song_id": F.col("track_id")})
    merged = cleaning.impute_from_artist_averages(linking.merge_songs(df))
    got = {r["track_id"]: (r["artist_familiarity"], r["artist_hotness"], r["song_hotness"]) for r in merged.collect()}
    assert got == {
        "T1": (0.75, 0.5, 0.0),
        "T2": (0.25, 0.5, 0.5),
        "T3": (0.5, 0.5, 0.25),
        "T4": (0.5, 0.375, 0.375),
    }


@pytest.mark.parametrize("mode", ["cubic"])
def test_unknown_mode_raises(spark, mode):
    with pytest.raises(ValueError):
        names.normalize("x", mode)

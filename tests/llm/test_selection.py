"""Fill-in-the-middle texts, importance resampling and licence scans against plain
versions of the same rules. All texts are made up for the tests."""

import collections
import math
import random
import re
import zlib
from hashlib import sha256

import pytest

from songcast.llm import fill_in_middle, importance, license_scan
from songcast.llm.words import alphanumeric_words

SCHEMA = "doc_id long, text string, n long, score string, output string"
TEXTS = [
    "one line", "a\nb\n\nc", "\n", "\n\n\n", "", None, "ends with a line\n", "Ü日本。\né 12 Ab-c\nlast", "has <S> inside\nx",
    "a <S\n>P> <\nM", "word " * 30_000 + "\nend", *["same text\nagain and again\n" * 12] * 3,
    *[" ".join(random.Random(i).choices(["tree", "sun", "Sea", "x1", "éa"], k=25)) for i in range(60)],
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 1, "s", "o") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no id\nx", 1, "s", "o"), rows[1]], SCHEMA).repartition(3)


@pytest.mark.parametrize("unit, pattern", [("line", r"[^\n]*\n|[^\n]+"), ("word", r"[^\s]*\s|[^\s]+"), ("sentence", r"[^.!?\n]*[.!?\n]|[^.!?\n]+")])
def test_units_equal_those_of_a_pattern(unit, pattern):
    rng = random.Random(4)
    for size in [*range(12), 600, 5000]:
        text = "".join(rng.choice("ab.\n é日!") for _ in range(size))
        parts = re.findall(pattern, text)
        found = fill_in_middle.Units(text.encode(), unit)
        assert found.count == len(parts)
        for n in {0, len(parts) // 3, len(parts)}:
            assert found.cut(n) == len("".join(parts[:n]).encode())


def test_the_middle_moves_to_the_end_and_comes_back(docs):
    rows = fill_in_middle.transform(docs).withColumn("back", fill_in_middle.restored()).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        text = TEXTS[r.doc_id] or "" if r.doc_id is not None else "no id\nx"
        assert r.back == text and r.n == len(re.findall(r"[^\n]*\n|[^\n]+", text))
        if r.doc_id is None or not text or "<S>" in text:
            assert (r.form, r.output, r.prefix_chars) == ("plain", text, None)
            continue
        prefix, middle = text[: r.prefix_chars], text[r.prefix_chars :][: r.middle_chars]
        suffix = text[r.prefix_chars + r.middle_chars :]
        forms = {"psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}
        assert r.output == forms[r.form]
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert {r.form for r in fill_in_middle.transform(docs, percent=0).collect()} == {"plain"}
    assert fill_in_middle.transform(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="unknown unit"):
        fill_in_middle.transform(docs, unit="page")


def _features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


@pytest.mark.parametrize("percent", [0, 5, 30, 100])
def test_the_documents_most_like_the_target_are_drawn(spark, docs, percent):
    target = ["the sun and the Sea", "sun tree sun", None, ""]
    rows = [(r.doc_id, *_features(r.text)) for r in docs.collect()]
    source = collections.Counter(b for _, _, found in rows for b in found)
    wanted = collections.Counter(b for t in target for b in _features(t)[1])
    s_all, t_all = sum(source.values()) + 10_000, sum(wanted.values()) + 10_000
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in source}
    expected = []
    for doc_id, n_words, found in rows:
        weight = sum(gain[b] for b in found)
        h = int(sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        expected.append([doc_id, len(found), weight, None if doc_id is None else weight + noise, None, n_words])
    able = sorted((r for r in expected if r[5] >= 20 and r[0] is not None), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100]):
        row[4] = rank + 1
    found = importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=percent)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(str(tuple(r[:5])) for r in expected)


def test_ties_go_to_the_smaller_document(spark):
    rows = spark.createDataFrame([(i, i // 40, 30) for i in range(200)], "doc_id long, score long, n long")
    assert importance.least_reaching(rows, rows.doc_id, 77, 0, 199) == 76
    assert importance.least_reaching(rows, rows.score, 81, 0, 4) == 2
    empty = rows.selectExpr("doc_id", "'' AS text").limit(0)
    assert importance.resample(empty, empty).count() == 0


@pytest.fixture(scope="module")
def scanner():
    return license_scan.Scanner(license_scan.standard_rules())


def _labels(scanner, text):
    return [scanner.rules[d.rule].label for d in scanner.detections(alphanumeric_words(text.encode()))]


@pytest.mark.parametrize("text, labels", [
    ("Licensed under CC BY-NC 4.0.", ["cc-by-nc-4.0"]),
    ("GNU Lesser General Public License v2.1, later the LGPL", ["lgpl-2.1", "lgpl"]),
    ("SPDX-License-Identifier: BSD-3-Clause", ["bsd-3-clause"]),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", ["mit"]),
    ("released under the MIT license. All rights reserved", ["mit", "proprietary"]),
    ("er kam mit der apache maschine; reserved seats, one clause", []),
    ("", []),
])
def test_the_most_specific_rule_names_the_license(scanner, text, labels):
    assert _labels(scanner, text) == labels


def test_keywords_lose_no_detection(scanner):
    """Every text that a rule matches holds one of its keywords, tried on texts made from the patterns."""
    for rule in scanner.rules:
        plain = rule.pattern
        while re.search(r"\([^()]*\)", plain):  # innermost groups first: optional ones go, others give their first choice
            plain = re.sub(r"\(\?:([^()]*)\)(\?|\*|\{0,\d+\})", "", plain, count=1) if re.search(
                r"\([^()]*\)(\?|\*|\{0)", plain) else re.sub(r"\(\?:([^()|]*)[^()]*\)(\{1,\d+\})?", r"\1", plain, count=1)
        for choice in plain.split("|"):
            text = re.sub(r"\[(.)[^]]*\]", r"\1", choice).replace(r"\w+", "w").replace(r"\d", "4")
            text = re.sub(r"(.)\?", r"\1", text)
            words = text.split()
            assert set(words) & set(rule.keywords.split()), (rule.label, text)


def test_containment_equals_a_plain_comparison(scanner):
    rng = random.Random(1)
    rules = [license_scan.Rule(str(i), "x", "x", priority=i % 3, always=i == 9) for i in range(10)]
    own = license_scan.Scanner(rules)
    for _ in range(50):
        found = list({license_scan.Detection(rng.randrange(10), a, a + rng.randrange(8)) for a in rng.choices(range(30), k=25)})

        def beats(a, b):
            key = lambda d: (-rules[d.rule].priority, d.first - d.last, d.rule)
            return a != b and a.first <= b.first and a.last >= b.last and key(a) < key(b) and not rules[a.rule].always

        expected = {d for d in found if rules[d.rule].always or not any(beats(o, d) for o in found)}
        assert set(own.without_contained(found)) == expected


def test_scan_of_odd_rows(docs):
    rows = license_scan.scan(docs).collect()
    assert len(rows) == len(TEXTS) + 2 and not any(r.detections for r in rows)
    assert {r.doc_id: r.n_words for r in rows}[5] == 0 and license_scan.scan(docs.limit(0)).count() == 0

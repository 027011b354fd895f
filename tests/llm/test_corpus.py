"""Corpus operators on small tables against plain versions of the same rules.

All documents are made up for the tests. They include null, empty, repeated and
long texts, and columns whose names the operators also use inside."""

import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from songcast.llm import (
    bpe_tree,
    chunk_dedup,
    components,
    language_id,
    line_templates,
    packing,
    perplexity,
    simhash,
    suffix_dedup,
    threshold_search,
    toxicity,
)
from songcast.llm.bpe import load_encoder
from songcast.llm.jobs import rank_file

SCHEMA = "doc_id long, text string, lang string, node long, units string"


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(n))


PASSAGE = words(1, 70)
TEXTS = [
    f"{words(2, 60)} {PASSAGE} {words(3, 40)}",
    f"{words(4, 30)}\n{PASSAGE} {words(5, 50)}",
    words(6, 120),
    words(6, 120),
    words(6, 120).replace(" ", "  ", 1),
    None,
    "",
    "   \n\t ",
    "one",
    "Übergröße café 日本語 " * 40,
    "x" * 9000,
    words(7, 5000),
    "don't  stop\n\n  it's 12 345 !!  ",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", 1, "u") for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_places_every_token_once(docs, nothing):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = packing.pack(docs, rank_file()).collect()
    for i, text in enumerate(TEXTS):
        pieces = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == i)
        expected = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4").tobytes()
        assert b"".join(p for _, p in pieces) == expected
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    padding = sum(0 if n & (n - 1) == 0 else 1024 - n for n in filled.values())
    assert max(filled.values()) <= 1024 and padding < 0.03 * sum(filled.values())
    assert packing.pack(nothing, rank_file()).count() == 0


def test_best_windows_cost_no_more_than_any_other_choice(monkeypatch):
    rng = np.random.default_rng(0)

    def cost(chosen, penalties, length):
        sizes = np.diff(chosen)
        if (sizes > length).any():
            return float("inf")
        padding = sum(0 if n & (n - 1) == 0 else length - n for n in sizes.tolist())
        return padding + packing.WINDOW_COST * len(sizes) + sum(penalties[c] for c in chosen[1:])

    for window_cost in [0, 3, 200] * 10:
        monkeypatch.setattr(packing, "WINDOW_COST", window_cost)
        cuts = np.append(0, np.cumsum(rng.integers(1, 12, 9)))
        penalties = rng.integers(0, 6, len(cuts))
        by_cut = dict(zip(cuts.tolist(), penalties.tolist()))
        choices = [[0] + [c for j, c in enumerate(cuts[1:-1].tolist()) if k >> j & 1] + [int(cuts[-1])] for k in range(256)]
        found = packing.best_windows(cuts, penalties, 20)
        assert cost(found, by_cut, 20) == min(cost(c, by_cut, 20) for c in choices)


def test_bpe_tree_equals_plain_encoding_and_decodes_to_the_text(docs, nothing, monkeypatch):
    encoder = load_encoder(rank_file())
    monkeypatch.setattr(bpe_tree, "LEAF_CHARS", 7)  # many joins
    for text in filter(None, TEXTS):
        text = text[:3000]
        assert np.frombuffer(bpe_tree.encode_text(encoder, text), "<u4").tolist() == encoder._bpe.encode_ordinary(text)
    coded = bpe_tree.decode(bpe_tree.encode(docs, rank_file()), rank_file()).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in coded} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert bpe_tree.encode(nothing, rank_file()).count() == 0


def test_simhash_classes_equal_all_pairs(spark, nothing):
    rng = random.Random(3)
    texts = [words(s, 40) for s in range(12)]
    texts += [t.replace(t.split()[rng.randrange(40)], "changed", 1) for t in texts * 8] + ["", None, "a b", "A  B"]
    docs = spark.createDataFrame([(i, t, "en", 1, "u") for i, t in enumerate(texts)], SCHEMA)
    prints = [simhash.fingerprint((t or "").encode(), 3) for t in texts]
    assert prints[-2] == xxhash.xxh64_intdigest("a b", 42) - (2**64 if xxhash.xxh64_intdigest("a b", 42) >> 63 else 0)
    for bits in (1, 2):
        expected = list(range(len(texts)))
        for _ in texts:
            for i, a in enumerate(prints):
                for j, b in enumerate(prints):
                    if ((a ^ b) & (2**64 - 1)).bit_count() <= bits:
                        expected[i] = min(expected[i], expected[j])
        rows = simhash.near_duplicates(docs, max_bits=bits).collect()
        assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(expected))
    assert simhash.near_duplicates(nothing).count() == 0


def test_crowded_blocks_give_the_same_classes(spark, monkeypatch):
    prints = [1 << i for i in range(0, 40, 2)] + [7 << 50, (7 << 50) | 1, 2**62]
    nodes = spark.createDataFrame(list(enumerate(prints)), "node long, fingerprint long")
    results = []
    for limit in (1, 1000):
        monkeypatch.setattr(simhash, "PAIRED_GROUP", limit)
        results.append(sorted(map(tuple, components.components(simhash.close_pairs(nodes, 2)).collect())))
    assert results[0] == results[1] and len(results[0]) == 21


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 101)], "a long, b long")
    assert dict(map(tuple, components.components(edges).collect())) == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_suffix_dedup_equals_brute_force(docs, nothing):
    seen, expected = {}, {}
    for i, text in enumerate(TEXTS):
        data, gone = (text or "").encode(), set()
        for at in range(len(data) - 49):
            if seen.setdefault(data[at : at + 50], i) < i:
                gone.update(range(at, at + 50))
        expected[i] = bytes(b for at, b in enumerate(data) if at not in gone)
    rows = suffix_dedup.remove_repeats(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == expected
    assert suffix_dedup.remove_repeats(nothing).count() == 0


def test_repeated_passages_go_and_other_text_and_columns_stay(docs, nothing):
    kept = chunk_dedup.drop_repeated_passages(docs)
    assert kept.columns == docs.columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert texts[0] == TEXTS[0] and texts[2] == TEXTS[2] and texts[3] == "" and texts[5] is None
    assert len(texts[1]) < len(TEXTS[1]) - 0.6 * len(PASSAGE)
    assert texts[1].endswith(TEXTS[1][-150:]) and texts[11] == TEXTS[11]
    assert chunk_dedup.drop_repeated_passages(nothing).count() == 0


@pytest.mark.parametrize("first, size", [(0x4E00, 3000), (0x3041, 80), (0x0E01, 46)])
def test_repeated_passages_go_from_scripts_without_spaces(spark, first, size):
    rng = random.Random(first)
    passage, *own = ("".join(chr(first + rng.randrange(size)) for _ in range(n)) for n in (120, 200, 200, 200, 200))
    docs = spark.createDataFrame([(0, own[0] + passage + own[1]), (1, own[2] + passage + own[3])], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in chunk_dedup.drop_repeated_passages(docs).collect()}
    assert texts[0] == own[0] + passage + own[1]
    assert texts[1].startswith(own[2]) and texts[1].endswith(own[3]) and len(texts[1]) < 400 + 60


def test_lines_of_one_template_keep_their_first_document(spark, nothing):
    rows = [
        "Posted by Ann on May 3 all rights are reserved here\nfirst words of a document about trees",
        "quite another line that nobody else wrote\nPosted by Tom on May 9 all rights are reserved here",
        "Posted by hand on a wall some way from here today\nPage 7",
        "Page 8",
        None,
        *[f"Posted by {name} on May {i} all rights are reserved here" for i, name in enumerate(["Eve", "Kim", "Lee", "Max", "Sue", "Zoe"])],
    ]
    docs = spark.createDataFrame([(i, t, "en", 1, "u") for i, t in enumerate(rows)], SCHEMA)
    texts = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}
    assert texts == {**dict(enumerate(rows)), 1: "quite another line that nobody else wrote", **{i: "" for i in range(5, 11)}}
    assert line_templates.drop_recurring_lines(nothing).count() == 0


def test_recurring_lines_without_fields_go_at_any_length(spark):
    lines = ["All rights reserved.", "版权所有未经许可不得转载本文内容", "Copyright 2024 Example Press", "Yes."]
    rows = ["\n".join([*lines, "Yes.", words(i, 9)]) for i in range(12)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    few = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs.where("doc_id < 9")).collect()}
    many = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}
    assert few == {0: rows[0], **{i: f"Yes.\nYes.\n{words(i, 9)}" for i in range(1, 9)}}
    assert many == {0: rows[0], **{i: words(i, 9) for i in range(1, 12)}}


def test_fields_are_positions_with_many_values(spark):
    names = [words(i, 2) for i in range(12)]
    paragraph = words(50, 60).split()
    rows = [f"Written by {name} for the evening news desk\n{words(i + 100, 9)}" for i, name in enumerate(names)]
    new = [" ".join(["The committee", verb, "the new budget of the town"]) for verb in ("approved", "rejected")]
    # Each differs from the first paragraph in a quarter of its words, somewhere else.
    near = [" ".join(paragraph[:at] + words(at, 15).split() + paragraph[at + 15 :]) for at in range(3, 45, 2)]
    texts = [*rows, *new, " ".join(paragraph), *near]
    docs = spark.createDataFrame([*enumerate(texts), (3, texts[3]), (None, texts[3])], "doc_id long, text string")
    found = line_templates.drop_recurring_lines(docs).collect()
    expected = {i: t if i == 0 or i >= len(rows) else t.split("\n")[1] for i, t in enumerate(texts)} | {None: texts[3]}
    assert {r.doc_id: r.text for r in found} == expected and len(found) == len(texts) + 2


def test_repeated_rows_are_one_document(spark):
    docs = spark.createDataFrame([(1, "Yes.\nsun")] * 12 + [(2, "Yes.\nmoon")], "doc_id long, text string")
    assert {r.text for r in line_templates.drop_recurring_lines(docs).collect()} == {"Yes.\nsun", "Yes.\nmoon"}


def test_search_equals_brute_force_with_ties(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.integers(-3, 4, 5).tolist() for i in range(300)} | {300: [], 301: [9]}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>").repartition(3)
    found = threshold_search.top_k(table, table.where("vec_id % 50 = 0"), 7).collect()
    expected = set()
    for q in range(0, 301, 50):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:7])}
    assert {tuple(r) for r in found} == expected
    assert threshold_search.top_k(table.limit(0), table, 7).count() == 0


def test_kneser_ney_probabilities_sum_to_one():
    codes, counts = np.unique(perplexity.ngrams(" ".join(filter(None, TEXTS)).encode()), return_counts=True)
    p = np.exp(perplexity.fit(codes, counts).log_probabilities.astype(float)).reshape(-1, perplexity.SYMBOLS)
    assert np.allclose(p.sum(axis=1), 1, atol=1e-4)


def test_quality_rules_reject_short_repeated_and_odd_texts(spark, nothing):
    texts = [words(s, 200) for s in range(60)] + ["too short", None, words(1, 10) + " " + "again and again " * 60, " ".join(f"{i}#{i * 7}%" for i in range(90))]
    docs = spark.createDataFrame([(i, t, "en" if i % 2 else None, 1, "u") for i, t in enumerate(texts)], SCHEMA)
    rows = {r.doc_id: r for r in perplexity.assess(docs).collect()}
    assert [i for i, r in sorted(rows.items()) if not r.kept] == [60, 61, 62, 63]
    assert [rows[i].base_failed for i in (60, 61, 62, 63)] == [True, True, True, False]
    assert perplexity.assess(nothing).count() == 0


def test_copies_do_not_set_the_perplexity_band(spark):
    rng, vocabulary = random.Random(1), words(8, 300).split()
    copied, *others = ([rng.choice(vocabulary) for _ in range(200)] for _ in range(401))
    near = [[*copied[:i], "changed", *copied[i + 1 :]] for i in range(200)]
    texts = [" ".join(t) for t in [*others, *[copied] * 1200, *near]]
    docs = spark.createDataFrame([(i, t, "en", 1, "u") for i, t in enumerate(texts)], SCHEMA)
    assert perplexity.assess(docs).where("kept").count() == len(texts)


def test_verdicts_do_not_depend_on_partitions(spark):
    rng, vocabulary = random.Random(4), words(8, 200).split()
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([15, 60, 200]))) for _ in range(150)]
    texts += texts[:40] + [t + " changed" for t in texts[:40]]
    docs = spark.createDataFrame([(i, t, "en", 1, "u") for i, t in enumerate(texts)], SCHEMA)
    one, many = (sorted(map(tuple, perplexity.assess(docs.repartition(n)).collect())) for n in (1, 23))
    assert one == many


def test_text_statistics_equal_plain_ones(spark):
    rng = random.Random(6)
    texts = ["\n".join(" ".join(rng.choices(["a", "b#", "$é", "日本"], k=rng.randrange(12))) for _ in range(rng.randrange(9))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, "en", 1, "u") for i, t in enumerate([*texts, None, "", "\u00a0x y\x1cz"])], SCHEMA)
    for r in perplexity.assess(docs).collect():
        text = (*texts, "", "", "\u00a0x y\x1cz")[r.doc_id]
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        runs = [tuple(own[i : i + 8]) for i in range(len(own) - 7)]
        repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)}
        expected = (len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(own) < 20 or 100 * len(repeated) > 30 * len(own))


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(0)
    lists = {"aa": ["tho", "ing", "wer", "the", "and"], "bb": ["que", "éau", "ione", "les", "çan"]}
    texts = [("".join(rng.choice(lists[k]) + rng.choice(["", " "]) for _ in range(60)), k) for k in ("aa", "bb") * 40]
    network = language_id.fit([t.encode() for t, _ in texts[:60]], [k for _, k in texts[:60]])
    rows = [(i, t) for i, (t, _) in enumerate(texts[60:])] + [(98, None), (99, "12 !")]
    found = {r.doc_id: r.lang_pred for r in language_id.identify(spark.createDataFrame(rows, "doc_id long, text string"), network).collect()}
    assert found == {**{i: k for i, (_, k) in enumerate(texts[60:])}, 98: "und", 99: "und"}


def test_language_samples_reach_the_end_of_long_texts(spark, nothing):
    texts = [(i, "en", "start " * 9000 + "end " * 3000) for i in range(3)] + [(4, "zh", "日本" * 4000 + "語"), (5, None, "x"), (6, "en", None), (7, "en", "")]
    docs = spark.createDataFrame(texts, "doc_id long, lang string, text string")
    found, languages = language_id.language_sample(docs.union(docs.where("doc_id = 4")), F.col("doc_id") != 1)
    assert sorted(languages) == ["en"] * 3 + ["zh"] * 2
    for text, language in zip(found, languages):
        words = text.split()
        assert len(words) <= language_id.SAMPLE_WORDS
        if language == "en" and words:
            assert 0.2 < words.count(b"end") / len(words) < 0.3
    assert language_id.language_sample(nothing, F.lit(True)) == ([], [])


def test_samples_of_common_languages_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE_DOCS", 20)
    docs = spark.range(3000).selectExpr("id doc_id", "if(id % 300 = 0, 'rare', 'common') lang", "concat('word', id) text")
    runs = [language_id.language_sample(docs.repartition(n), F.lit(True)) for n in (1, 7)]
    assert runs[0] == runs[1] and runs[0][1] == ["common"] * 20 + ["rare"] * 10


def test_rare_insults_raise_the_score(spark):
    rng = random.Random(0)
    marks = [f"slur{words(i, 1)}{i}" for i in range(100)]  # made-up stand-ins for insults, each in few documents

    def text(toxic):
        own = words(rng.random(), 60).split()
        for at in (5, 25, 45) if toxic else ():
            own[at] = rng.choice(marks)
        return " ".join(own)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(2400)]
    long = (9000, words(1, 9000) + " " + " ".join(marks[:6]), 1)  # insults at the very end
    odd = [(9001, None, None), (9002, "", None), (9002, "", 1), (9003, " ".join(marks[6:9]), None)]
    table = spark.createDataFrame([*rows, long, *odd], "doc_id long, text string, aside int").repartition(3)
    labels = table.select("doc_id", F.col("aside").alias("toxic"))
    model = toxicity.fit(toxicity.labelled_sample(table, labels, F.col("doc_id") % 3 != 1))
    scores = {r.doc_id: r.score for r in toxicity.score(table, model).collect()}
    held = [(scores[i], toxic) for i, _, toxic in rows if i % 3 == 1]
    assert np.mean([s >= 0.7 for s, toxic in held if toxic]) > 0.9
    assert np.mean([s >= 0.7 for s, toxic in held if not toxic]) < 0.05
    assert scores[9000] >= 0.7 > scores[9001] == scores[9002] and len(scores) == 2404
    none = toxicity.fit(toxicity.labelled_sample(table, labels.limit(0), F.lit(True)))
    assert toxicity.score(table.where("doc_id = 1"), none).first().score == 0.5

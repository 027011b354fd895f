"""Find licences that documents name or quote.

Ordered signature rules are matched against a text's words. Each licence has a rule
for its name, one for a grant ("licensed under the ..."), and one for its tag in source
files; sentences of licence texts have rules of their own. A rule is tried only on texts
that hold one of its keywords, so most texts meet no pattern at all.

Detections overlap: a grant contains the licence's name, and "LGPL version 2.1" contains
"LGPL". Rules of higher priority go first, and a detection is dropped when a kept one of
higher priority, or a longer one of the same, contains its words. Phrases that the caller
wants counted in any case are rules that are never dropped.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songcast.llm.common import map_batches, text_bytes
from songcast.llm.license_rules import NAMES, NOTICES
from songcast.llm.words import alphanumeric_words

_GRANT = (
    r"(?:licen[cs]ed|released|distributed|available|published|provided|covered|redistribute it|shared)(?: to you)? "
    r"under (?:the )?(?:terms of )?(?:the )?(?:an? )?(?:{name})(?: license)?"
)
# Confidence by kind of rule: a tag or a sentence of a licence, a grant, a bare name.
SURE, GRANTED, NAMED = 1.0, 0.9, 0.6


@dataclass(frozen=True)
class Rule:
    """A pattern over words, tried on texts that hold one of the `keywords` (separated by
    spaces). Of two that overlap, the one of higher `priority` wins; `always` rules
    neither lose nor win."""

    label: str
    keywords: str
    pattern: str
    priority: int = 1
    confidence: float = NAMED
    always: bool = False


def standard_rules() -> list[Rule]:
    """Rules for all known licences."""
    rules = [Rule(label, words, sentence, 3, SURE) for label, words, sentence in NOTICES]
    for label, (words, name) in NAMES.items():
        tag = f"spdx license identifier {label.replace('-', ' ').replace('.', ' ')}(?: only| or later)?"
        rules += [
            Rule(label, "spdx", tag, 4, SURE),
            Rule(label, words, _GRANT.format(name=name), 2, GRANTED),
            Rule(label, words, name),
        ]
    return rules


@dataclass(frozen=True)
class Detection:
    rule: int
    first: int
    last: int


class Scanner:
    """Compiled rules, found by their keywords."""

    def __init__(self, rules: Iterable[Rule]):
        self.rules = list(rules)
        self.patterns = [re.compile(rf"(?<= )(?:{r.pattern})(?= )") for r in self.rules]
        self.by_keyword: dict[bytes, list[int]] = {}
        for i, rule in enumerate(self.rules):
            for word in rule.keywords.split():
                self.by_keyword.setdefault(word.encode(), []).append(i)

    def detections(self, words: list[bytes]) -> list[Detection]:
        """Kept detections by position; `first` and `last` are word numbers from 0."""
        tried = {i for word in self.by_keyword.keys() & words for i in self.by_keyword[word]}
        if not tried:
            return []
        text = f" {b' '.join(words).decode('utf-8', 'replace')} "
        spans = sorted((m.start(), m.end(), i) for i in tried for m in self.patterns[i].finditer(text))
        found, at, number = [], 0, -1
        for start, end, rule in spans:
            number += text.count(" ", at, start)
            at = start
            found.append(Detection(rule, number, number + text.count(" ", start, end)))
        return self.without_contained(found)

    def without_contained(self, found: list[Detection]) -> list[Detection]:
        """Detections that no kept one of higher priority, or longer one of the same, contains."""
        kept = [d for d in found if self.rules[d.rule].always]
        others = [d for d in found if not self.rules[d.rule].always]
        winners: list[Detection] = []
        for priority in sorted({self.rules[d.rule].priority for d in others}, reverse=True):
            starts = [d.first for d in winners]
            reach = list(accumulate((d.last for d in winners), max))
            end, fresh = -1, []
            own = [d for d in others if self.rules[d.rule].priority == priority]
            for d in sorted(own, key=lambda d: (d.first, -d.last, d.rule)):
                before = bisect_right(starts, d.first)
                if d.last > end and not (before and reach[before - 1] >= d.last):
                    fresh.append(d)
                    end = d.last
            winners = sorted(winners + fresh, key=lambda d: d.first)
        return sorted(kept + winners, key=lambda d: (d.first, d.last, d.rule))


def scan(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """`doc_id`, `n_words` and `detections` of every row's whole text.

    A detection has its rule's `label`, `confidence` and `always`, and the numbers of
    its `first` and `last` word. Null and empty texts have none. Repeated rows get
    equal results, and other columns are not used.
    """
    rules = standard_rules() if rules is None else rules
    shared = docs.sparkSession.sparkContext.broadcast(rules)
    compiled: list[Scanner] = []

    def work(batch: pa.RecordBatch) -> dict:
        if not compiled:
            compiled.append(Scanner(shared.value))
        scanner, counts, found = compiled[0], [], []
        for text in text_bytes(batch):
            words = alphanumeric_words(text)
            counts.append(len(words))
            found.append(
                [
                    {
                        "label": scanner.rules[d.rule].label,
                        "confidence": scanner.rules[d.rule].confidence,
                        "always": scanner.rules[d.rule].always,
                        "first": d.first,
                        "last": d.last,
                    }
                    for d in scanner.detections(words)
                ]
            )
        kind = pa.struct({"label": pa.string(), "confidence": pa.float64(), "always": pa.bool_(), "first": pa.int64(), "last": pa.int64()})
        return {"doc_id": batch.column("doc_id"), "n_words": pa.array(counts, pa.int64()), "detections": pa.array(found, pa.list_(kind))}

    schema = (
        "doc_id long, n_words long, "
        "detections array<struct<label: string, confidence: double, always: boolean, first: long, last: long>>"
    )
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), work, schema)

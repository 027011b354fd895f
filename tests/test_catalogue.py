"""Canonical songs, misspelt names and feature summaries against plain versions of the
same rules. Rows are made up for the tests, or come from the small tables."""

import random

import pytest

from songcast.operators import groups
from songcast.sources import tables


def test_long_chains_are_one_group(spark):
    nodes = [f"n{i:03}" for i in random.Random(1).sample(range(1000), 300)]
    links = [*zip(nodes, nodes[1:]), ("x", "y"), ("y", "x"), ("z", "z")]
    found = dict(map(tuple, groups.connected(spark.createDataFrame(links, "a string, b string")).collect()))
    assert found == {**{n: min(nodes) for n in nodes if n != min(nodes)}, "y": "x"}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]

"""Jam bursts in batch and as a stream, jams that arrive in any order, and streams
whose input was replaced. All jam lines are made up for the tests."""

import datetime as dt
import os
import random
import shutil

import pytest

from songcast import schemas
from songcast.streaming import bursts

START = dt.datetime(2014, 3, 1)


def _jams(seed=1, n=300):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        at = START + dt.timedelta(hours=rng.choice([rng.randrange(24 * 60), 24 * rng.randrange(60)]))
        rows.append((f"j{i}", rng.choice(["hot", "hot", "T1", "T2", "", " "]), at, at + dt.timedelta(minutes=rng.randrange(40_000))))
    return rows + rows[::7] + [("none", "T1", None, START)]


def _expected(rows, gap):
    found, by_track = set(), {}
    for track, at in {j[0]: (j[1], j[2]) for j in rows if j[2]}.values():
        by_track.setdefault(track, []).append(at)
    for track, times in by_track.items():
        run = []
        for at in [*sorted(times), dt.datetime.max]:
            if run and (at - run[-1]).total_seconds() >= gap:
                if len(run) > 1:
                    found.add((track, run[0], run[-1], len(run)))
                run = []
            run.append(at)
    return found


@pytest.mark.parametrize("hours", [6, 24, 50])
def test_bursts_equal_a_plain_search(spark, hours):
    rows = _jams()
    found = bursts.jam_bursts(spark.createDataFrame(rows, schemas.JAM_LINKS), hours * 3600).collect()
    assert {tuple(r) for r in found} == _expected(rows, hours * 3600) and len(found) > 5

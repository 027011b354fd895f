"""Ranges, price curves, drift and models of supplied files, against plain versions of
the same rules. Rows are made up for the tests, or come from the small tables."""

import bisect
import random

import pytest
from pyspark.sql import functions as F

from songcast import schemas
from songcast.operators import profiling, ranges
from songcast.plans import build, modeling
from songcast.sources import written


def pooled(points, sign):
    """Least squares for values that never fall (sign 1) or never rise (-1)."""
    blocks = []
    for price in sorted({p for p, _ in points}):
        own = [sign * d for p, d in points if p == price]
        blocks.append([sum(own), len(own), [price]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n, prices = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + prices]
    return {p: sign * total / n for total, n, prices in blocks for p in prices}


@pytest.mark.parametrize("points", [
    [(1.0, 10), (2.0, 40), (3.0, 20)],
    [(1.0, 5), (2.0, 5)],
    [(float(p), 100 - 3 * p + random.Random(p * 7 + i).randrange(60)) for p in range(30) for i in range(1 + p % 4)],
    [],
])
def test_price_curve_equals_pooling(spark, points):
    curve, report = modeling.price_curve(spark.createDataFrame(points, "mean_price double, downloads int"))
    found = {r.mean_price: r.expected_downloads for r in curve.collect()}
    error = lambda fit: sum((fit[p] - d) ** 2 for p, d in points)
    both = {"rising": pooled(points, 1), "falling": pooled(points, -1)}
    if not points:
        assert not found and report.count() == 0
        return
    best = "falling" if error(both["falling"]) < error(both["rising"]) - 1e-9 else "rising"
    assert found == pytest.approx(both[best])
    assert tuple(report.first()) == (best, pytest.approx((error(found) / len(points)) ** 0.5))


def test_shift_equals_the_largest_gap_of_shares(spark):
    rng = random.Random(3)
    one, other = ([(rng.gauss(m, 1), float(rng.randrange(5)), 1.0) for _ in range(n)] for m, n in ((0, 700), (0.5, 300)))
    frames = [spark.createDataFrame(rows, "a double, b double, c double") for rows in (one, other)]
    found = {r.feature: r for r in profiling.distribution_shift(*frames, ["a", "b", "c"]).collect()}
    for i, name in enumerate("abc"):
        x, y = (sorted(r[i] for r in rows) for rows in (one, other))
        gap = max(abs(bisect.bisect(x, v) / len(x) - bisect.bisect(y, v) / len(y)) for v in x + y)
        assert found[name].shift == pytest.approx(gap) and (found[name].one_rows, found[name].other_rows) == (700, 300)
    empty = profiling.distribution_shift(frames[0], frames[1].limit(0), ["a", "b"]).collect()
    assert [(r.other_rows, r["shift"]) for r in empty] == [(0, None)] * 2


def test_ranges_hold_on_unseen_rows(spark):
    rows = spark.range(12_000).select(
        (F.rand(1) * 10).alias("prediction"), F.rand(2).alias("part"), F.randn(3).alias("noise")
    ).withColumn("label", F.exp(F.col("noise")) * F.col("prediction")).persist()
    rows.count()
    found = ranges.calibrate(rows.where("part < 0.5"))
    tested = rows.where("part >= 0.5").withColumns(ranges.range_columns(found))
    inside, width, low, high = tested.agg(
        F.avg(F.col("label").between(F.col("lower"), F.col("upper")).cast("int")), F.avg(F.col("upper") - F.col("lower")),
        F.percentile("label", F.lit(0.05)), F.percentile("label", F.lit(0.95)),
    ).first()
    assert 0.88 < inside < 0.92 and width < high - low
    assert found.count() == 10 and ranges.calibrate(rows.limit(0)).count() == 0
    few = ranges.calibrate(rows.limit(7)).collect()
    assert len(few) == 1 and few[0].upto is None and few[0].lower < few[0].upper


def test_download_ranges_are_saved_with_their_model(spark, data_root):
    rows = modeling.calibrated_download_ranges(spark, f"{data_root}/sf0.001", max_iter=2, max_depth=3).collect()
    assert rows and all(r.lower <= r.upper for r in rows)


def test_a_file_with_other_header_names(spark, tiny, scratch):
    table = build.written_training_table(spark, tiny)
    written.write_csv(table.toDF(*[f"c{i}" for i in range(len(table.columns), 0, -1)]), f"{scratch}/file", header=True)
    report = modeling.train_from_file(spark, tiny, f"{scratch}/file", max_iter=2, max_depth=3).first()
    assert report.train_rows + report.test_rows == build.training_examples(spark, tiny).count()
    assert (report.layout, report.algorithm) == ("named15", "gbt")
    with pytest.raises(ValueError, match="unknown layout"):
        modeling.train_from_file(spark, tiny, f"{scratch}/file", "named16")
    with pytest.raises(ValueError, match="11 columns"):
        modeling.train_from_file(spark, tiny, f"{scratch}/file", "numeric11")


def test_drift_of_the_small_tables(spark, tiny):
    rows = {r.feature: r for r in modeling.serving_feature_drift(spark, tiny).collect()}
    assert set(rows) == set(schemas.MODEL_INPUTS)
    assert all(0 < r.drift <= 1 and r.training_rows and r.served_rows for r in rows.values())

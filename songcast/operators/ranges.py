"""Ranges around predictions that hold for a given share of unseen rows.

A model's error on its own training rows says little about new ones, so ranges come
from calibration rows that the fit has not seen. These are cut into bins by their
prediction. The true values in a bin give the range of every new row whose prediction
falls into it. The values outside are divided between both ends as it makes the ranges
of all bins shortest, which suits skewed values such as sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 10
# A bin needs so many rows for its outer values to be reliable.
BIN_ROWS = 200
# Shares of the values outside that may lie below the range.
BELOW = [0.0, 0.25, 0.5, 0.75, 1.0]
CALIBRATION = "upto double, lower double, upper double"


def calibrate(scored: DataFrame, share: float = 0.9) -> DataFrame:
    """The range of each bin of `prediction` (`upto` its largest, null for the last bin)
    that holds `share` of the bin's `label` values. At most `BINS` rows; none without rows."""
    spark, rows = scored.sparkSession, scored.count()
    bins = max(1, min(BINS, rows // BIN_ROWS))
    cuts = [i / bins for i in range(1, bins)]
    edges = sorted(set(scored.agg(F.percentile_approx("prediction", cuts, 100_000)).first()[0] or [])) if cuts and rows else []
    number = sum([(F.col("prediction") > e).cast("int") for e in edges], F.lit(0))
    sizes = scored.groupBy(number.alias("bin")).agg(F.count("*").alias("n"))
    found = {}
    for size in sizes.collect():
        # With n values, the next one lies below the kth smallest with a chance of k / (n + 1).
        n, own = size["n"], scored.where(number == size["bin"])
        miss = (1 - share) * (n + 1)
        places = [(max(0.0, b * miss / n), min(1.0, 1 - (1 - b) * miss / n)) for b in BELOW]
        values = own.agg(F.percentile(F.col("label"), F.lit([p for pair in places for p in pair]))).first()[0]
        found[size["bin"]] = (n, list(zip(values[::2], values[1::2])))
    if not found:
        return spark.createDataFrame([], CALIBRATION)
    widths = [sum(n * (ranges[i][1] - ranges[i][0]) for n, ranges in found.values()) for i in range(len(BELOW))]
    best = widths.index(min(widths))
    upto = [*edges, None]
    result = [(upto[b], float(ranges[best][0]), float(ranges[best][1])) for b, (_, ranges) in sorted(found.items())]
    return spark.createDataFrame([*result[:-1], (None, *result[-1][1:])], CALIBRATION)


def range_columns(calibration: DataFrame) -> dict[str, Column]:
    """`lower` and `upper` of a row by its `prediction`."""
    rows = sorted(calibration.collect(), key=lambda r: (r["upto"] is None, r["upto"]))  # at most BINS

    def pick(side: str) -> Column:
        column = F.lit(rows[-1][side] if rows else None).cast("double")
        for r in reversed(rows[:-1]):
            column = F.when(F.col("prediction") <= r["upto"], F.lit(r[side])).otherwise(column)
        return column

    return {"lower": pick("lower"), "upper": pick("upper")}

"""Statistics over whole tables: correlations, missing-value profiles and
row-count reports.

Each statistic is one aggregation pass with built-in aggregate functions
(partial aggregation on the map side, a single small result), then an
`unpivot`/`stack` to one row per feature. Nothing is collected to the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songcast.operators.numbering import running_totals


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both sides are present.

    Null (never an error) when fewer than two rows or either side has zero
    variance; `corr` would raise or give NaN in those cases.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    x, y = x.cast("double"), y.cast("double")
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def pair_count(x: str | Column, y: str | Column) -> Column:
    """Rows where both sides are present."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    return F.regr_count(y.cast("double"), x.cast("double"))


def stack_wide(df: DataFrame, names: list[str], fields: list[str], name_col: str) -> DataFrame:
    """One-row wide `df` with columns `<name>__<field>` to one row per name."""
    args = ", ".join(
        [f"'{n}', " + ", ".join(f"`{n}__{f}`" for f in fields) for n in names]
    )
    out = ", ".join([name_col] + fields)
    return df.selectExpr(f"stack({len(names)}, {args}) AS ({out})")


def feature_correlations(df: DataFrame, cols: list[str], label: str = "downloads") -> DataFrame:
    """(feature, r, rows): each column's correlation with `label`."""
    aggs = []
    for c in cols:
        aggs.append(pearson(c, label).alias(f"{c}__r"))
        aggs.append(pair_count(c, label).alias(f"{c}__rows"))
    return stack_wide(df.agg(*aggs), cols, ["r", "rows"], "feature")


def missing_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(feature, rows, missing_rows) for each column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__missing_rows"))
    wide = df.agg(*aggs)
    for c in cols:
        wide = wide.withColumn(f"{c}__rows", F.col("_rows"))
    return stack_wide(wide, cols, ["rows", "missing_rows"], "feature")


def groups_without_value(df: DataFrame, group: str, cols: list[str]) -> DataFrame:
    """(group, feature, rows) for each group in which a column has no value
    on any row. One aggregation by `group`; hot groups are pre-aggregated
    on the map side."""
    per_group = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(f"{c}__present") for c in cols]
    )
    stacked = per_group.selectExpr(
        group,
        "rows",
        f"stack({len(cols)}, "
        + ", ".join(f"'{c}', `{c}__present`" for c in cols)
        + ") AS (feature, present)",
    )
    return stacked.filter(F.col("present") == 0).select(group, "feature", "rows")


def row_counts(named: dict[str, DataFrame], name_col: str = "stage") -> DataFrame:
    """(name, rows) for each named DataFrame, as one union of aggregations."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias(name_col), "rows") for n, df in named.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rmse(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> Column:
    """Root mean squared error of `prediction` against `label`; null on no rows."""
    err = F.col(label).cast("double") - F.col(prediction)
    return F.sqrt(F.avg(err * err))


def distribution_shift(one: DataFrame, other: DataFrame, cols: list[str]) -> DataFrame:
    """(feature, one_rows, other_rows, shift) for each column: the largest difference,
    over all values, between the shares of both sides' rows that do not exceed it.

    Null when a side has no rows. Equal values are counted together first, so the
    ordered part works on distinct values only.
    """
    sides = [
        df.unpivot([], [F.col(c).cast("double").alias(c) for c in cols], "feature", "value").groupBy("feature", "value")
        .agg(F.count("*").alias("n")).withColumn("side", F.lit(side))
        for side, df in (("one", one), ("other", other))
    ]
    counts = sides[0].unionByName(sides[1]).groupBy("feature", "value").agg(
        *[F.coalesce(F.sum(F.when(F.col("side") == s, F.col("n"))), F.lit(0)).alias(s) for s in ("one", "other")]
    )
    sums = running_totals(counts, "feature", "value", ["one", "other"])
    sizes = [F.broadcast(df.agg(F.count("*").alias(f"{s}_rows"))) for s, df in (("one", one), ("other", other))]
    gap = F.abs(F.try_divide("one", "one_rows") - F.try_divide("other", "other_rows"))
    names = one.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
    shifts = sums.crossJoin(sizes[0]).crossJoin(sizes[1]).groupBy("feature").agg(F.max(gap).alias("shift"))
    return names.crossJoin(sizes[0]).crossJoin(sizes[1]).join(shifts, "feature", "left")

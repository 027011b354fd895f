"""A training table that follows deliveries equals one built anew. All sales here are
drawn from the small tables and changed for the tests."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import normalise_rows
from songcast.operators import cleaning, linking
from songcast.plans import build, sales_update
from songcast.sources import tables


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_updates_equal_a_rebuild(spark, data_root, scratch, dataset):
    folder = f"{data_root}/{dataset}"
    sales = tables.download_stats(spark, folder)
    draw = F.pmod(F.xxhash64("artist_name", "title"), F.lit(10))
    dearer = sales.withColumn("mean_price", F.when(draw == 3, F.lit("9.5")).otherwise(F.col("mean_price")))
    deliveries = [sales.where(draw > 1), dearer.union(sales.where(draw == 5)), dearer.limit(0), sales, sales]
    table = sales_update.following_table(spark, folder, scratch)
    assert table.table().count() == 0
    before = Counter()
    for number, delivery in enumerate(deliveries):
        changes = table.update(delivery).collect()
        songs = cleaning.impute_from_artist_averages(build.written_merged_songs(spark, folder))
        rebuilt = linking.build_training_table(songs, cleaning.valid_downloads(delivery), *build.written_counts(spark, folder))
        after = normalise_rows(rebuilt.collect())
        assert normalise_rows(table.table().collect()) == after
        assert len(changes) == len({r[:-2] for r in changes}) and all(r[-2] != r[-1] for r in changes)
        gained = Counter()  # rows that differ in rounding alone count together
        for r in changes:
            gained[next(iter(normalise_rows([r[:-2]])))] += r.copies_after - r.copies_before
        assert {r: n for r, n in gained.items() if n} == {r: after[r] - before[r] for r in before | after if before[r] != after[r]}
        before = after
        assert table.version() == min(number + 1, 4)  # the last delivery repeats the one before


def test_only_changed_names_are_written(spark, tiny, scratch):
    sales = tables.download_stats(spark, tiny)
    table = sales_update.following_table(spark, tiny, scratch)
    table.update(sales)
    known = build.training_table(spark, tiny).select("artist_name", "title").first()
    names = [F.lower(F.regexp_replace(c, r"[\s,;]", "")) for c in ("artist_name", "title")]
    table.update(sales.where(~((names[0] == known[0]) & F.coalesce(names[1] == known[1], F.lit(False)))))
    assert spark.read.parquet(f"{scratch}/names/version=2").count() == 1
    assert spark.read.parquet(f"{scratch}/rows/version=2").count() == 0
    assert table.table().where((F.col("artist_name") == known[0]) & (F.col("title") == known[1])).count() == 0

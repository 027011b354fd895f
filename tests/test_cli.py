"""The command-line runner lists jobs and runs one."""

import os

from songcast import cli


def test_list_and_run(spark, tiny, scratch, capsys):
    assert cli.main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "training_table" in listed and "train_gbt_model" in listed and "models_dir" not in listed
    out = os.path.join(scratch, "jam_counts")
    assert cli.main(["jam_counts", tiny, "--output", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{tiny}/jam_links.parquet").select("track_id").distinct().count()

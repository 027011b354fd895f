"""Run one songcast job from the command line.

    python -m songcast JOB TABLES_DIR [--output PATH] [--format parquet|csv] [--show N]
    spark-submit --master yarn songcast/cli.py JOB TABLES_DIR --output PATH

JOB is the name of a job function taking (spark, tables_dir), such as
`training_table`, `raw_input_quality` or `predict_downloads`. The session
comes from the environment (spark-submit or `SparkSession.builder`), so the
master, resources and `spark.checkpoint.dir` are set where the cluster is
configured. With --output the result is written (replacing the folder);
otherwise its row count is printed, and --show prints the first rows.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from songcast.plans import build, modeling, reports, serving
from songcast.streaming import jobs as streaming_jobs

JOB_MODULES = [build, serving, reports, modeling, streaming_jobs]


def _is_job(fn) -> bool:
    """A job takes (spark, tables_dir), every other argument has a default,
    and it returns a DataFrame."""
    sig = inspect.signature(fn)
    params = list(sig.parameters.values())
    if [p.name for p in params[:2]] != ["spark", "tables_dir"]:
        return False
    if any(p.default is p.empty and p.kind is not p.VAR_KEYWORD for p in params[2:]):
        return False
    return sig.return_annotation in ("DataFrame", "'DataFrame'") or getattr(sig.return_annotation, "__name__", "") == "DataFrame"


def list_jobs() -> list[str]:
    found = set()
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and _is_job(fn):
                found.add(name)
    return sorted(found)


def find_job(name: str):
    """The job function called `name`."""
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if inspect.isfunction(fn) and not name.startswith("_") and _is_job(fn):
            return fn
    raise SystemExit(f"no job called {name!r}; see `python -m songcast --list`")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="songcast", description="Run one songcast job.")
    parser.add_argument("job", nargs="?", help="job name, such as training_table")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the raw <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here (replacing it)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=0, help="print this many rows of the result")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(list_jobs()))
        return 0
    if not args.job or not args.tables_dir:
        parser.error("JOB and TABLES_DIR are required")
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"songcast-{args.job}").getOrCreate()
    result = job(spark, args.tables_dir)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(args.output)
        else:
            writer.parquet(args.output)
        print(f"{args.job}: written to {args.output}")
    else:
        print(f"{args.job}: {result.count()} rows")
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Readers of the raw input tables stored as Parquet.

Each table is read with its explicit schema (never inferred), so a job
fails fast on a schema change and Catalyst can prune columns and push
filters into the Parquet scan. `tables_dir` holds one `<name>.parquet`
file or folder per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from songcast import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read raw table `name` with its fixed schema."""
    schema = schemas.RAW_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def song_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "song_info")


def download_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "download_stats")


def jam_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "jam_links")


def play_triplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "play_triplets")


def query_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "query_lines")


def jam_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "jam_users")

"""Writers and readers of the tables the jobs hand to one another.

The merged song table, the training sets, the feature store and the
predictions are comma-separated files, as downstream tools expect. Writers
and readers share one set of CSV options (quoting included), so a written
table reads back to the same rows. Writes are distributed (one file per
task) and replace earlier output; readers use explicit schemas. When a
header is written, readers check the header names against the schema
instead of trusting positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from songcast import schemas

# Options shared by every writer and reader of comma-separated tables. A
# missing value is written as \N so that it stays distinct from an empty
# string, which is written as "".
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# What a text field cannot hold as it is: a line break would end the row, and
# the text \\N would read as missing. "%" comes first, and last in reading.
ENCODED = {"%": "%25", "\n": "%0A", "\r": "%0D", "\\N": "%5CN"}


def _recoded(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """`df` with each first text of `pairs` replaced by the second in string columns."""

    def recode(column: Column) -> Column:
        for old, new in pairs:
            column = F.replace(column, F.lit(old), F.lit(new))
        return column

    texts = {f.name: recode(F.col(f"`{f.name}`")) for f in df.schema if isinstance(f.dataType, T.StringType)}
    return df.withColumns(texts) if texts else df


def write_csv(df: DataFrame, path: str, header: bool, single_file: bool = False) -> None:
    """Replace `path` with `df` as comma-separated text. Line breaks, per cent
    signs and the text \\N in a field are written as %0A, %0D, %25 and %5CN."""
    out = _recoded(df.coalesce(1) if single_file else df, list(ENCODED.items()))
    out.write.mode("overwrite").options(**CSV_OPTIONS).option("header", header).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool) -> DataFrame:
    """Read a table written by `write_csv` with an explicit schema.

    With a header, the header names must equal the schema's names.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("mode", "PERMISSIVE").schema(schema)
    if header:
        reader = reader.option("header", True).option("enforceSchema", False)
    return _decoded(reader.csv(path))


def _decoded(df: DataFrame) -> DataFrame:
    return _recoded(df, [(new, old) for old, new in reversed(ENCODED.items())])


def write_artist_averages(df: DataFrame, path: str) -> None:
    """Write the 7-field artist means table (id, then six means) without a header."""
    write_csv(df.select(schemas.ARTIST_AVERAGES.fieldNames()), path, header=False)


def read_artist_averages(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless artist means table; it can replace the means that
    the catalogue job would otherwise compute from the songs."""
    return read_csv(spark, path, schemas.ARTIST_AVERAGES, header=False)


def write_merged_songs(df: DataFrame, path: str) -> None:
    """Write the 17-field merged song table without a header."""
    write_csv(df.select(schemas.MERGED_SONGS.fieldNames()), path, header=False)


def read_merged_songs(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, schemas.MERGED_SONGS, header=False)


def write_training_table(df: DataFrame, path: str, header: bool = True) -> None:
    """Write the 15-field training table, with a header by default."""
    write_csv(df.select(schemas.TRAINING_TABLE.fieldNames()), path, header=header)


def read_training_file(spark: SparkSession, path: str, layout: str = "named15") -> DataFrame:
    """Read a written training file of the given layout by its header."""
    if layout not in schemas.LAYOUTS:
        raise ValueError(f"unknown layout {layout!r}; expected one of {sorted(schemas.LAYOUTS)}")
    schema, _ = schemas.LAYOUTS[layout]
    return read_csv(spark, path, schema, header=True)


def open_store(spark: SparkSession, path: str) -> DataFrame:
    """The feature store written at `path`; a clear error when there is none."""
    columns = schemas.FEATURE_STORE.fieldNames()
    try:
        found = spark.read.options(**CSV_OPTIONS).option("header", True).csv(path).columns
    except AnalysisException as error:
        raise FileNotFoundError(f"no feature store at {path!r}") from error
    if found != columns:
        raise ValueError(f"{path!r} holds no feature store: its columns are {found}, not {columns}")
    return read_training_file(spark, path, "keyed9")


def scan_training_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a comma-separated file with a header: by `schema` when given
    (names checked against the header), else with inferred types, which
    costs an extra pass over the file."""
    if schema is not None:
        return read_csv(spark, path, schema, header=True)
    return _decoded(spark.read.options(**CSV_OPTIONS).option("header", True).option("inferSchema", True).csv(path))


def scan_training_text(spark: SparkSession, path: str) -> DataFrame:
    """A comma-separated file with a header as text columns, whatever their names."""
    return _decoded(spark.read.options(**CSV_OPTIONS).option("header", True).csv(path))


def write_layout(df: DataFrame, path: str, layout: str) -> None:
    """Write a training file in `layout`'s column order, with a header."""
    schema, _ = schemas.LAYOUTS[layout]
    write_csv(df.select(schema.fieldNames()), path, header=True)


def write_predictions(df: DataFrame, path: str, columns=("prediction",), single_file: bool = False) -> None:
    """Replace `path` with headerless predictions (one column by default)."""
    write_csv(df.select(*columns), path, header=False, single_file=single_file)

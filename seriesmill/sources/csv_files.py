"""Read and write CSV in the common interchange dialect: a header, quoted fields, doubled quotes and no trimming."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seriesmill.operators.ordering import with_row_number
from seriesmill.session import run_concurrently
from seriesmill.sources import files
from seriesmill.sources.schemas import CATALOGUE_FIELDS, SERIES_CATALOGUE

_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads a quoted empty field as null unless nullValue is a sentinel that never occurs in the data.
READ_OPTIONS = {**_DIALECT, "multiLine": True, "nullValue": "\ufdd0null\ufdd0"}

# Match a line that is a complete record. Whitespace-only lines are excluded, since Spark would skip them.
_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_COMPLETE_RECORD_PATTERN = (
    rf"\A(?![\x00- ]++\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
)
# File paths are hashed to this many values, which bounds the data collected to the driver.
_FILE_HASHES = 1 << 16


def write_csv(df: DataFrame, folder: str) -> DataFrame:
    """Atomically write a new folder of CSV files and read it back."""
    files.write_atomically(
        df.sparkSession, folder, df.write.options(**WRITE_OPTIONS).csv
    )
    return read_csv(df.sparkSession, folder, df.schema)


def checkpoint_csv(df: DataFrame, folder: str) -> DataFrame:
    """Checkpoint ``df`` with ``write_csv``, or read the folder if it exists, so that a restarted job skips the step."""
    spark = df.sparkSession
    return (
        read_csv(spark, folder, df.schema)
        if files.exists(spark, folder)
        else write_csv(df, folder)
    )


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files. Without a schema, column names come from the header and all columns are strings."""
    return spark.read.options(**READ_OPTIONS).csv(path, schema=schema)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV records as strings, with a ``_place`` sort key that orders them by file name and position in the file.

    Multiline CSV files aren't splittable, so Spark reads each in a single task. The lines are therefore scanned first,
    and only files with an unclosed quote on some line are read in multiline mode. All others are split as usual.
    """
    file_hash = F.pmod(F.xxhash64("_metadata.file_path"), F.lit(_FILE_HASHES))
    partial_lines = spark.read.text(path).filter(
        ~F.col("value").rlike(_COMPLETE_RECORD_PATTERN)
    )
    (multiline_hashes,), multiline_df = run_concurrently(
        spark,
        partial_lines.agg(F.collect_set(file_hash)).first,
        lambda: read_csv(spark, path),
    )
    splittable_df = (
        spark.read.options(**READ_OPTIONS)
        .option("multiLine", False)
        .csv(path, schema=multiline_df.schema)
    )
    scans = (
        [
            splittable_df.filter(~file_hash.isin(multiline_hashes)),
            multiline_df.filter(file_hash.isin(multiline_hashes)),
        ]
        if multiline_hashes
        else [splittable_df]
    )
    sort_key = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    return reduce(
        DataFrame.union, [scan.withColumn("_place", sort_key) for scan in scans]
    )


def find_id_column(columns: list[str]) -> str:
    """Return the series id column: ``series_id``, or else the first whose name contains "id" (case-insensitive)."""
    candidates = [name for name in columns if name == "series_id"] or [
        name for name in columns if "id" in name.lower()
    ]
    if not candidates:
        raise ValueError(f"no series id column among {columns}")
    return candidates[0]


def read_listed_series(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``CATALOGUE_FIELDS`` as strings from a CSV file, or from a folder of files with the same header.

    Only an id column is required (see ``find_id_column``); missing fields are null. Keeps ``_place`` and any ``line_no``.
    """
    records_df = read_records(spark, path)
    fields = [
        *CATALOGUE_FIELDS,
        "_place",
        *{"line_no"}.intersection(records_df.columns),
    ]
    column_mapping = {name: name for name in records_df.columns} | {
        "series_id": find_id_column(records_df.columns)
    }
    quoted_columns = {
        field: f"`{name.replace('`', '``')}`" for field, name in column_mapping.items()
    }
    return records_df.selectExpr(
        *[f"{quoted_columns.get(field, 'string(NULL)')} AS {field}" for field in fields]
    )


def read_series_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a series list as ``series_catalogue`` rows, from a ``.parquet`` table with that schema or from CSV.

    CSV records without a ``line_no`` column are numbered from 1, ordered by file name and position in the file.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(SERIES_CATALOGUE.ddl).parquet(path)
    series_df = read_listed_series(spark, path)
    if "line_no" in series_df.columns:
        return SERIES_CATALOGUE.conform(series_df)
    return with_row_number(series_df, ["_place"], "line_no").select(
        SERIES_CATALOGUE.columns
    )


def read_list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``*.csv`` files as ``catalogue_files`` rows, numbered from 1 in file name order."""
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder)
    )
    content_df = files_df.select(
        F.col("_metadata.file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("saved_at"),
        F.regexp_replace(F.col("content").cast("string"), r"\A\uFEFF", "").alias(
            "content"
        ),
    )
    return with_row_number(content_df, ["file_name"], "file_id").select(
        "file_id", "file_name", "saved_at", "content"
    )

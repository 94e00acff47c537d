"""Readers for files in a landing folder, selected by a regular expression on their paths."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from auditmarts.functions.text import is_full_match
from auditmarts.sources.inputs import literal_rows
from auditmarts.sources.storage import Location

# Records may contain line breaks, so unpacked files delimit them with the byte 0xFF, which never occurs in UTF-8.
_RECORD_FRAMING = {"encoding": "ISO-8859-1", "lineSep": "\xff\n"}


def scan_matching_files(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: str | StructType,
    pattern: str = ".*",
    **options,
) -> DataFrame:
    """Read the files whose path relative to ``folder`` fully matches ``pattern`` (case-sensitive).

    Spark evaluates the filter on the file listing, so other files are never opened. Processed files aren't
    tracked: every load rereads all matching files.
    """
    reader = (
        spark.read.format(file_format)
        .schema(schema)
        .options(recursiveFileLookup=True, **options)
    )
    return reader.load(str(folder)).where(
        is_full_match(path_below(Location(spark, folder)), pattern)
    )


def load_parquet_by_name(
    spark: SparkSession, folder: str, schema: str | StructType, pattern: str = ".*"
) -> DataFrame:
    """Read Parquet files with different schemas as one table.

    Each file's columns are matched to ``schema`` by name, ignoring case, and widened where needed. Extra
    columns aren't read, and missing ones are null.
    """
    if spark.conf.get("spark.sql.caseSensitive").lower() == "true":
        raise ValueError(
            "matching columns in any case needs spark.sql.caseSensitive=false"
        )
    return scan_matching_files(spark, folder, "parquet", schema, pattern)


def read_whole_files(
    spark: SparkSession, folder: str, pattern: str = ".*"
) -> DataFrame:
    """Return the relative ``file_path`` and the ``content`` of each non-empty text file matching ``pattern``."""
    files = scan_matching_files(
        spark, folder, "text", "content string", pattern, wholetext=True
    )
    return files.select(
        path_below(Location(spark, folder)).alias("file_path"), "content"
    )


def require_matching_file(spark: SparkSession, folder: str, pattern: str) -> None:
    """Raise ``FileNotFoundError`` unless a non-empty file matches, so a mistyped pattern can't empty a table."""
    if not Location(spark, folder).exists():
        raise FileNotFoundError(f"there is no folder {folder}")
    files = spark.read.load(str(folder), "binaryFile", recursiveFileLookup=True)
    if (
        files.where(is_full_match(path_below(Location(spark, folder)), pattern))
        .where("length > 0")
        .isEmpty()
    ):
        raise FileNotFoundError(f"no file in {folder} matches {pattern}")


def unpack_records(staged_records: DataFrame, folder: str) -> None:
    """Write staged records as text files in a new folder, prefixing each with its record number and a comma.

    Each source file becomes a partition of part files, so large files can be written and read in parallel.
    """
    lines = staged_records.select(
        "file_path", F.concat_ws(",", "record_no", "content").alias("value")
    )
    lines.hint("rebalance", "file_path").write.partitionBy("file_path").options(
        **_RECORD_FRAMING
    ).text(folder)


def read_unpacked_records(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read ``file_path``, ``record_no`` and ``content`` from the unpacked files whose path matches ``pattern``."""
    schema = "value string, file_path string"
    if Location(spark, folder).last_match("file_path=*"):
        lines = spark.read.schema(schema).options(**_RECORD_FRAMING).text(folder)
    else:
        lines = literal_rows(spark, [], schema)
    record_no = F.substring_index("value", ",", 1)
    return lines.where(is_full_match(F.col("file_path"), pattern)).select(
        "file_path",
        record_no.cast("long").alias("record_no"),
        F.substr("value", F.length(record_no) + 2).alias("content"),
    )


def path_below(folder: Location) -> Column:
    """Return the path of each row's source file, relative to ``folder``."""
    folder_prefix = rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{folder.depth()}}}/"
    encoded_path = F.regexp_replace("_metadata.file_path", folder_prefix, "")
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))

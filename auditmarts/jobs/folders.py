"""Generic loaders for folders of CSV and JSON files, with quarantining of invalid input."""

import json
import logging
import re
from typing import NamedTuple

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType, VariantType

from auditmarts.functions.columns import column_named, pushdown_barrier
from auditmarts.functions.dates import is_slashed_date
from auditmarts.functions.records import (
    is_json_object_array,
    extract_json_objects,
    parse_json_variant,
)
from auditmarts.jobs.outcome import Outcome
from auditmarts.operators.conform import clean_text
from auditmarts.sources.csv_files import parse_csv_records, read_csv_records
from auditmarts.sources.exports import Export
from auditmarts.sources.files import read_whole_files, require_matching_file
from auditmarts.sources.published import Table
from auditmarts.sources.storage import materialized

log = logging.getLogger(__name__)

PROVENANCE_COLUMNS = ("file_path", "record_no")


def load_csv_folder(
    folder: str,
    pattern: str,
    schema: str | StructType,
    target: Table,
    quarantine: Table,
    allow_rejects: bool = True,
    header_records: int = 0,
    provenance: bool = False,
) -> Outcome:
    """Overwrite ``target`` from CSV files whose path fully matches ``pattern``, applying ``schema`` by position.

    Values are never trimmed, rounded or repaired. Invalid records go to ``quarantine`` with their file path, record
    number, rejection reason and raw content. The load fails and leaves ``target`` unchanged if no file matches, or if
    any record is rejected and ``allow_rejects`` is false. Set ``provenance`` to include the file path and record
    number in the loaded rows.
    """
    spark = target.spark
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    require_matching_file(spark, folder, pattern)
    records_df = read_csv_records(spark, folder, pattern).where(
        F.col("record_no") > header_records
    )
    with materialized(
        parse_csv_records(records_df, schema), "csv-records"
    ) as parsed_df:
        rejected_count = quarantine.replace(
            parsed_df.dropna(subset="reason").select(
                *PROVENANCE_COLUMNS, "reason", "content"
            )
        )
        if rejected_count and not allow_rejects:
            return Outcome({}, ("rejected_records",), {"rejected": rejected_count})
        loaded_count = target.replace(
            parsed_df.where(F.col("reason").isNull()).select(
                *PROVENANCE_COLUMNS * provenance, "fields.*"
            )
        )
    log.info(
        "loaded %d records into %s and rejected %d",
        loaded_count,
        target.path,
        rejected_count,
    )
    return Outcome({target.path: loaded_count}, figures={"rejected": rejected_count})


class ConversionResult(NamedTuple):
    row_count: int
    unreadable_files: int
    slashed_date_columns: list[str]


def convert_json_folder(
    folder: str,
    export: Export,
    quarantine: Table,
    pattern: str = ".*",
    schema: str | StructType | None = None,
) -> ConversionResult:
    """Overwrite ``export`` with cleaned records from files that each contain one JSON array.

    Files that are not exactly one complete array of objects produce no rows and go to ``quarantine``. If ``schema``
    is omitted, it is inferred from all objects; if provided, any value that can't be cast fails the conversion.
    The previous export is preserved if the conversion fails or no file matches.

    With an explicit ``schema``, files are parsed and exported in a single pass. That pass collects the paths of
    unreadable files, and only those are read again.
    """
    require_matching_file(export.spark, folder, pattern)
    files_df = read_whole_files(export.spark, folder, pattern)
    unreadable_obs = Observation()
    date_obs = Observation()
    parsed_df = files_df.select(
        "*", pushdown_barrier(parse_json_variant(F.col("content")).alias("variant"))
    )
    flagged_df = parsed_df.withColumn("intact", is_json_object_array(F.col("variant")))
    schema = (
        StructType.fromDDL(schema)
        if isinstance(schema, str)
        else schema or _infer_common_schema(flagged_df)
    )

    unreadable_paths = F.collect_list(F.when(~F.col("intact"), F.col("file_path")))
    objects_df = _explode_valid_objects(
        flagged_df.observe(unreadable_obs, F.to_json(unreadable_paths).alias("paths")),
        schema,
    )
    cleaned_df = clean_text(objects_df.select("object.*"))
    string_cols = [field.name for field in schema if field.dataType == StringType()]
    slashed_counts = F.array(
        *(F.count_if(is_slashed_date(column_named(name))) for name in string_cols)
    ).cast("array<long>")
    try:
        with export.replacing(
            cleaned_df.observe(date_obs, F.to_json(slashed_counts).alias("slashed"))
        ) as row_count:
            unreadable_count = quarantine.replace(
                files_df.where(
                    F.col("file_path").isin(json.loads(unreadable_obs.get["paths"]))
                )
            )
    except Exception as error:
        # An aborted pass may not have observed every file, so rescan for unreadable ones.
        quarantine.replace(flagged_df.where(~F.col("intact")).select(files_df.columns))
        if isinstance(error, SparkRuntimeException) and error.__context__:
            # Raise cast failures as Py4JJavaError, consistent with read and write failures.
            raise error.__context__ from None
        raise
    counts = json.loads(date_obs.get["slashed"])
    result = ConversionResult(
        row_count,
        unreadable_count,
        sorted(name for name, count in zip(string_cols, counts) if count),
    )
    log.info("%s: %s", export.path, result)
    return result


def _explode_valid_objects(flagged_df: DataFrame, element_type: DataType) -> DataFrame:
    return flagged_df.where("intact").select(
        F.explode(extract_json_objects(F.col("variant"), element_type)).alias("object")
    )


def _infer_common_schema(flagged_df: DataFrame) -> StructType:
    """Infer a schema from all valid objects, using strings for mixed or unknown types.

    Parquet requires at least one column, so fall back to a single ``value`` column if no keys are found.
    """
    (schema_ddl,) = (
        _explode_valid_objects(flagged_df, VariantType())
        .agg(F.schema_of_variant_agg("object"))
        .first()
    )
    if schema_ddl in (None, "VOID", "OBJECT<>"):
        return StructType().add("value", "string")
    return StructType.fromDDL(
        re.sub(r"\b(VOID|VARIANT)(?=[,>])", "STRING", schema_ddl).replace(
            "OBJECT<", "STRUCT<"
        )
    )

"""Profile the source tables to show the effects of cleaning and the data quality issues that remain."""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from auditmarts.functions.columns import column_named
from auditmarts.functions.dates import (
    SLASHED_DATE_PATTERN,
    is_date_text_column,
    parse_iso_date,
    normalize_date_text,
)
from auditmarts.operators import profiling
from auditmarts.operators.checks import count_rows_by_key
from auditmarts.operators.conform import (
    clean_text,
    conform_to_schema,
    extract_rejected_values,
)
from auditmarts.operators.joins import union_all
from auditmarts.plans.catalog import target_columns, target_schema
from auditmarts.sources.inputs import SCHEMAS, SOURCE_TABLES, InputFolder, literal_rows


def date_text_columns(schema: StructType) -> list[str]:
    return [
        field.name
        for field in schema
        if field.dataType == StringType() and is_date_text_column(field.name)
    ]


def other_text_columns(schema: StructType) -> list[str]:
    return [
        field.name
        for field in schema
        if field.dataType == StringType() and not is_date_text_column(field.name)
    ]


def count_date_text_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each distinct value of every date-text column with its row count and its cleaned and parsed forms."""
    unpivoted_df = union_all(
        profiling.unpivot_text_columns(
            name, df.select(*map(column_named, date_text_columns(df.schema)))
        )
        for name, df in tables.items()
    )
    cleaned = normalize_date_text(F.col("value"))
    return count_rows_by_key(unpivoted_df, unpivoted_df.columns).select(
        "table_name",
        "column_name",
        F.col("value").alias("raw_value"),
        cleaned.alias("cleaned"),
        parse_iso_date(cleaned).alias("parsed"),
        "row_count",
    )


def clean_rows_with_slashes(df: DataFrame) -> DataFrame:
    """Filter to rows containing a slash and clean them, reducing the input to regex matching.

    Date-text columns are dropped because cleaning removes all their slashes.
    """
    slash_conditions = [
        column_named(name).contains("/") for name in other_text_columns(df.schema)
    ]
    return clean_text(
        df.drop(*date_text_columns(df.schema)).where(
            reduce(or_, slash_conditions, F.lit(False))
        )
    )


def count_rejects(tables: Mapping[str, DataFrame], catalog_df: DataFrame) -> DataFrame:
    """Count the occurrences of each non-empty value that cannot be cast to its target type in the replica."""
    columns_by_table = target_columns(catalog_df, list(tables))
    all_rejects_df = literal_rows(
        catalog_df.sparkSession,
        [],
        "table_name string, column_name string, raw_value string",
    )
    for name, df in tables.items():
        if columns_by_table[name]:
            rejects_df = extract_rejected_values(
                conform_to_schema(df, target_schema(columns_by_table[name], df.schema))
            )
            all_rejects_df = all_rejects_df.union(
                rejects_df.select(F.lit(name), "column_name", "raw_value")
            )
    return count_rows_by_key(all_rejects_df, all_rejects_df.columns)


def date_text_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw date string with its cleaned and parsed forms."""
    return count_date_text_values(
        _load_source_tables(spark, data_dir, having=date_text_columns)
    )


def slashed_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text columns with values that still fully match YYYY/MM/DD after cleaning."""
    return profiling.columns_matching_pattern(
        _load_text_with_slashes(spark, data_dir), SLASHED_DATE_PATTERN
    )


def slashed_date_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three values per text column that still contain a YYYY/MM/DD date after cleaning."""
    return profiling.sample_pattern_matches(
        _load_text_with_slashes(spark, data_dir), SLASHED_DATE_PATTERN, order_by="id"
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null and approximate distinct counts for every source column to detect invalid keys before a load."""
    return profiling.approximate_profile(_load_source_tables(spark, data_dir))


def replication_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run replication and return the source values that would be converted to null."""
    sources = InputFolder(spark, data_dir, declared=False)
    catalog_df = InputFolder(spark, data_dir)["catalog_columns"]
    return count_rejects({name: sources[name] for name in SOURCE_TABLES}, catalog_df)


def _load_text_with_slashes(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    tables = _load_source_tables(spark, data_dir, having=other_text_columns)
    return {name: clean_rows_with_slashes(df) for name, df in tables.items()}


def _load_source_tables(
    spark: SparkSession,
    data_dir: str,
    having: Callable[[StructType], list[str]] = StructType.fieldNames,
) -> dict[str, DataFrame]:
    """Load the source tables for which ``having`` selects at least one column. Other tables are never opened."""
    folder = InputFolder(spark, data_dir)
    return {
        name: folder[name]
        for name in SOURCE_TABLES
        if having(StructType.fromDDL(SCHEMAS[name]))
    }

"""Column profiling across sets of tables; each table is scanned once for all its columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from auditmarts.functions.columns import column_named
from auditmarts.functions.text import is_full_match
from auditmarts.operators.joins import union_all
from auditmarts.sources.inputs import literal_rows

# 2^14 registers give a standard error of 0.8% in at most 16 kB per sketch.
SKETCH_PRECISION = 14


def exact_profile(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``row_count``, ``null_count`` and ``distinct_count`` per table and column, including empty tables.

    Each table is shuffled separately after partial aggregation by value, so low-cardinality columns shuffle
    few rows.
    """
    column_keys = [
        (table_name, column)
        for table_name, df in tables.items()
        for column in df.columns
    ]
    column_ids = {key: column_id for column_id, key in enumerate(column_keys)}
    value_counts = literal_rows(
        spark, [], "column_no int, whole bigint, text string, count bigint"
    )
    for table_name, df in tables.items():
        row_cells = F.array(
            [
                _encode_cell(column_ids[table_name, field.name], field)
                for field in df.schema
            ]
        )
        value_counts = value_counts.union(
            df.select(F.inline(row_cells)).groupBy("column_no", "whole", "text").count()
        )
    is_null = F.col("whole").isNull() & F.col("text").isNull()
    column_stats = value_counts.groupBy("column_no").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(is_null, F.col("count"))).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
    )
    column_rows = [(column_id, *key) for key, column_id in column_ids.items()]
    columns_df = literal_rows(
        spark, column_rows, "column_no int, table_name string, column_name string"
    )
    return (
        columns_df.join(column_stats, "column_no", "left").drop("column_no").fillna(0)
    )


def approximate_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact ``row_count`` and ``null_count`` and a HyperLogLog ``distinct_estimate`` per column.

    Binary, array and map columns are skipped. Each task shuffles only one sketch per column.
    """
    return union_all(_sketch_table(table_name, df) for table_name, df in tables.items())


def columns_matching_pattern(
    tables: Mapping[str, DataFrame], pattern: str
) -> DataFrame:
    """Return the string columns in which any value fully matches ``pattern``, with their ``match_count``."""
    cells = union_all(
        unpivot_text_columns(table_name, df) for table_name, df in tables.items()
    )
    matches = cells.where(is_full_match(F.col("value"), pattern))
    return matches.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("match_count")
    )


def sample_pattern_matches(
    tables: Mapping[str, DataFrame], pattern: str, order_by: str, limit: int = 3
) -> DataFrame:
    """Return the first ``limit`` values per string column that contain a match for ``pattern``.

    Spark also applies the rank filter within each task, so only a few rows per task are shuffled.
    """
    cells = union_all(
        unpivot_text_columns(table_name, df, [order_by])
        for table_name, df in tables.items()
    )
    rank = F.row_number().over(
        Window.partitionBy("table_name", "column_name").orderBy(order_by)
    )
    return (
        cells.where(F.col("value").rlike(pattern))
        .withColumn("sample_no", rank)
        .where(F.col("sample_no") <= limit)
        .select(
            "table_name",
            "column_name",
            "sample_no",
            order_by,
            F.col("value").alias("sample_value"),
        )
    )


def _encode_cell(column_id: int, field: StructField) -> Column:
    """Encode a value of any type as a struct; encodings are equal exactly when the values are."""
    value = column_named(field.name)
    long_value = F.lit(None)
    string_value = F.lit(None)
    if isinstance(field.dataType, (IntegralType, BooleanType)):
        long_value = value
    elif isinstance(field.dataType, DateType):
        long_value = F.unix_date(value)
    elif isinstance(field.dataType, TimestampType):
        long_value = F.unix_micros(value)
    elif isinstance(field.dataType, (FloatType, DoubleType)):
        string_value = F.when(value == 0, 0.0).otherwise(value)
    elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
        string_value = F.to_json(value)
    else:
        string_value = value
    return F.struct(
        F.lit(column_id).alias("column_no"),
        long_value.cast("long").alias("whole"),
        string_value.cast("string").alias("text"),
    )


def _sketch_table(table_name: str, df: DataFrame) -> DataFrame:
    def build_stats(name: str) -> Column:
        value = column_named(name)
        # Hash first so the sketch accepts every type and counts empty strings, which it would otherwise skip.
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_PRECISION
        )
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.count(F.lit(1)).alias("row_count"),
            (F.count(F.lit(1)) - F.count(value)).alias("null_count"),
            F.least(F.hll_sketch_estimate(sketch), F.count(value)).alias(
                "distinct_estimate"
            ),
        )

    skipped_types = (BinaryType, ArrayType, MapType)
    column_stats = [
        build_stats(field.name)
        for field in df.schema
        if not isinstance(field.dataType, skipped_types)
    ]
    return df.agg(F.array(column_stats).alias("columns")).select(F.inline("columns"))


def unpivot_text_columns(
    table_name: str, df: DataFrame, id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot string columns into rows of ``table_name``, the ``id_columns``, ``column_name`` and ``value``."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    cells = F.array(
        [
            F.struct(F.lit(name).alias("name"), column_named(name).alias("value"))
            for name in string_columns
        ]
    )
    typed_cells = cells.cast("array<struct<column_name:string,value:string>>")
    return df.select(
        F.lit(table_name).alias("table_name"), *id_columns, F.inline(typed_cells)
    )

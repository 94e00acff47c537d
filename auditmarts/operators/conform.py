"""Conform source DataFrames to the schema of their target table.

The target schema is authoritative. Casting and cleaning compile to a single projection, so a load needs no
shuffle and reads only the source columns present in the target.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from auditmarts.functions.columns import column_named
from auditmarts.functions.dates import (
    to_local_date,
    is_date_text_column,
    normalize_date_text,
    parse_date_text,
)
from auditmarts.functions.flags import number_flag, text_flag
from auditmarts.functions.text import FREE_TEXT_COLUMNS, strip_cjk

# Sentinel target type: keep the source column's type instead of casting it.
KEEP_SOURCE_TYPE = NullType()

# The column in which ``conform_to_schema`` lists each row's values that failed type conversion.
REJECTED = "_rejected"

_TEMPORAL = (DateType, TimestampType, TimestampNTZType)
_EXACT_NUMBER = (IntegralType, DecimalType)


def find_field(schema: StructType, name: str) -> StructField | None:
    """Return the field matching ``name`` case-insensitively, or None; raise if the match is ambiguous."""
    matches = [field for field in schema if field.name.lower() == name.lower()]
    if len(matches) > 1:
        raise ValueError(
            f"column {name} is ambiguous: {', '.join(field.name for field in matches)}"
        )
    return matches[0] if matches else None


def select_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema`` by case-insensitive column name, filling missing columns with null."""
    columns = []
    for target_field in schema:
        source_field = find_field(df.schema, target_field.name)
        value = column_named(source_field.name) if source_field else F.lit(None)
        columns.append(value.cast(target_field.dataType).alias(target_field.name))
    return df.select(columns)


def clean_text(df: DataFrame) -> DataFrame:
    """Strip CJK ideographs from free-text columns and normalise date strings, without casting."""
    string_columns = [
        field.name for field in df.schema if field.dataType == StringType()
    ]
    return df.withColumns(
        {name: _clean(name.lower(), column_named(name)) for name in string_columns}
    )


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    keep_nulls: Collection[str] = (),
    zone: str = "UTC",
) -> DataFrame:
    """Return the target columns, cast and cleaned with lower-case names, followed by ``REJECTED``.

    Missing and binary source columns become '' for strings and null otherwise. Null booleans then default
    to false, and null integers and decimals to 0 unless listed in ``keep_nulls``. Timestamps are truncated
    to the day, using ``zone`` if they are timezone-aware. CJK ideographs are stripped from free text and
    date strings are normalised. A value that can't be cast without losing precision becomes null and,
    unless it was empty, is listed in ``REJECTED``.
    """
    converted, columns, rejections = {}, [], []
    for field in schema:
        name = field.name.lower()
        raw, raw_type = blank_missing_or_binary(
            find_field(df.schema, name), field.dataType
        )
        converted[f"_converted_{name}"] = _convert(raw, raw_type, field.dataType, zone)
        value = column_named(f"_converted_{name}")
        if field.dataType == StringType():
            value = _clean(name, value)
        elif field.dataType == KEEP_SOURCE_TYPE:
            value = _clean(name, value) if raw_type == StringType() else value
        elif field.dataType != raw_type:
            rejections.append(_build_rejection(name, raw, value))
        if isinstance(field.dataType, _EXACT_NUMBER) and name not in keep_nulls:
            value = fill_numeric_nulls(raw, value, field.dataType)
        columns.append(value.alias(name))
    rejected = F.array(*rejections).cast(
        "array<struct<column_name:string,raw_value:string>>"
    )
    any_rejected = F.coalesce(*rejections).isNotNull() if rejections else F.lit(False)
    return df.withColumns(converted).select(
        *columns, F.when(any_rejected, rejected).alias(REJECTED)
    )


def extract_rejected_values(conformed_df: DataFrame) -> DataFrame:
    """Return one row per value that failed conversion, with its row's first column as ``row_key``."""
    row_key = column_named(conformed_df.columns[0]).cast("string").alias("row_key")
    rejected_df = conformed_df.where(F.col(REJECTED).isNotNull())
    return rejected_df.select(row_key, F.inline(REJECTED)).where(
        F.col("column_name").isNotNull()
    )


def blank_missing_or_binary(
    source_field: StructField | None, target_type: DataType
) -> tuple[Column, DataType]:
    """Return the source column and its type, substituting '' or null if it is missing or binary."""
    if source_field is not None and source_field.dataType != BinaryType():
        return column_named(source_field.name), source_field.dataType
    if target_type == StringType():
        return F.lit(""), target_type
    placeholder_type = StringType() if target_type == KEEP_SOURCE_TYPE else target_type
    return F.lit(None).cast(placeholder_type), placeholder_type


def coerce_boolean(raw: Column, raw_type: DataType) -> Column:
    """Convert a flag of any type to boolean; null becomes false and unrecognised values become null."""
    if isinstance(raw_type, BooleanType):
        flag = raw
    elif isinstance(raw_type, (FloatType, DoubleType)):
        flag = F.when(~F.isnan(raw), number_flag(raw))
    elif isinstance(raw_type, NumericType):
        flag = number_flag(raw)
    else:
        flag = text_flag(raw.cast("string"))
    return F.when(raw.isNull(), False).otherwise(flag)


def truncate_temporal(
    raw: Column, raw_type: DataType, target_type: DataType, zone: str
) -> Column:
    """Truncate a date, timestamp or date string to the day, returning a date or a midnight timestamp."""
    if isinstance(raw_type, TimestampType):
        day = to_local_date(raw, zone)
    elif isinstance(raw_type, _TEMPORAL):
        day = raw.cast("date")
    else:
        day = parse_date_text(raw.cast("string"))
    if isinstance(target_type, TimestampType):
        return F.to_utc_timestamp(
            F.timestamp_seconds(F.unix_date(day).cast("long") * 86400), zone
        )
    return day.cast(target_type)


def fill_numeric_nulls(raw: Column, converted: Column, target_type: DataType) -> Column:
    """Replace source nulls with 0; failed conversions stay null so they aren't mistaken for 0."""
    return F.when(raw.isNull(), F.lit(0).cast(target_type)).otherwise(converted)


def _convert(
    raw: Column, raw_type: DataType, target_type: DataType, zone: str
) -> Column:
    if isinstance(target_type, BooleanType):
        return coerce_boolean(raw, raw_type)
    if isinstance(target_type, _TEMPORAL):
        return truncate_temporal(raw, raw_type, target_type, zone)
    if target_type in (raw_type, KEEP_SOURCE_TYPE):
        return raw
    value = raw.try_cast(target_type)
    if isinstance(target_type, _EXACT_NUMBER) and isinstance(raw_type, FractionalType):
        return F.when(value.try_cast(raw_type) == raw, value)
    if isinstance(target_type, DecimalType) and raw_type == StringType():
        return F.when(value.cast("double") == raw.try_cast("double"), value)
    return value


def _clean(name: str, text: Column) -> Column:
    if name in FREE_TEXT_COLUMNS:
        return strip_cjk(text)
    return normalize_date_text(text) if is_date_text_column(name) else text


def _build_rejection(name: str, raw: Column, converted: Column) -> Column:
    raw_text = raw.cast("string")
    rejection = F.struct(F.lit(name).alias("column_name"), raw_text.alias("raw_value"))
    return F.when(converted.isNull() & (raw_text != ""), rejection)

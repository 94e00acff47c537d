"""Strict parsing of raw CSV records and JSON documents.

Spark's built-in parsers are permissive: they repair malformed quoting, ignore trailing content after a JSON
value and coerce numbers to strings. Loads must detect these cases to quarantine invalid input.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from auditmarts.functions.dates import parse_iso_date
from auditmarts.functions.text import is_full_match

# Matches a quoted or unquoted field and its trailing comma, anchored to the previous match. Possessive
# quantifiers keep matching linear and avoid stack growth regardless of field length.
_CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),'
_CSV_UNCLOSED_QUOTE_PATTERN = (
    r'(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+'
)
_CSV_NULLS = ("", r"\N")
_CSV_TIMESTAMP_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)?"
)

# End-of-document sentinel, randomized so that it can't collide with input data.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def split_csv_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes and stopping at the first field with malformed quoting."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
    )


def has_valid_csv_quoting(record: Column, fields: Column) -> Column:
    return F.array_join(fields, ",") == record


def has_unclosed_csv_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return is_full_match(line, _CSV_UNCLOSED_QUOTE_PATTERN)


def csv_value(field: Column) -> Column:
    r"""Unquote and unescape a CSV field. Empty fields and ``\N`` become null only when unquoted."""
    unquoted = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).when(~field.isin(*_CSV_NULLS), field)


def cast_csv_field(text: Column, data_type: DataType) -> Column:
    """Strictly cast a field to ``data_type``, returning null if it would need trimming, rounding or coercion."""
    match data_type:
        case StringType():
            return text
        case DateType():
            return parse_iso_date(text)
        case BooleanType():
            pattern = "(?i:true|false)|[01]"
        case DecimalType(precision=precision, scale=scale) if scale:
            pattern = (
                rf"-?[0-9]{{1,{max(precision - scale, 1)}}}(?:\.[0-9]{{1,{scale}}})?"
            )
        case IntegralType() | DecimalType():
            pattern = "-?[0-9]+"
        case FractionalType():
            pattern = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
        case TimestampNTZType():
            pattern = _CSV_TIMESTAMP_PATTERN
        case TimestampType():
            pattern = _CSV_TIMESTAMP_PATTERN + "(?:Z|[-+][0-9]{2}:[0-9]{2})?"
        case _:
            raise TypeError(f"a CSV field can't hold {data_type.simpleString()}")
    return F.when(is_full_match(text, pattern), text.try_cast(data_type))


def parse_json_variant(text: Column) -> Column:
    """Parse a JSON array of arbitrary objects for ``is_json_object_array`` and ``extract_json_objects``.

    The input is wrapped in an array with a trailing sentinel, which is at index 1 only if the input is a single value.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]')))


def is_json_object_array(variant: Column) -> Column:
    """Check whether the parsed input was exactly one complete array of objects. Never returns null."""
    has_sentinel = F.try_variant_get(variant, "$[1]", "string") == _END_SENTINEL
    # Only objects can be cast to structs, and an empty struct avoids converting their values.
    empty_structs = F.try_variant_get(variant, "$[0]", "array<struct<>>")
    return F.coalesce(has_sentinel & F.forall(empty_structs, F.isnotnull), F.lit(False))


def extract_json_objects(variant: Column, element_type: DataType) -> Column:
    """Extract an ``element_type`` array from a variant that passes ``is_json_object_array``. Failed casts raise."""
    return F.variant_get(variant, "$[0]", ArrayType(element_type).json())


def _wrap_in_envelope(text: Column) -> Column:
    """Wrap the input in a JSON object under ``records``. Return null if it closes the object or injects keys."""
    envelope = F.concat(F.lit('{"records":'), text, F.lit(f',"{_END_SENTINEL}":true}}'))
    return F.when(
        F.json_object_keys(envelope) == F.lit(["records", _END_SENTINEL]), envelope
    )


def parse_json_document(text: Column, schema: StructType) -> Column:
    """Parse a JSON array of flat objects for ``is_valid_json_document`` and ``extract_json_records``.

    The input is wrapped in an envelope object so that content before or after the array is invalid. String
    fields are read as variants to distinguish quoted from unquoted values.
    """
    fields = [
        StructField(f.name, VariantType() if f.dataType == StringType() else f.dataType)
        for f in schema
    ]
    envelope_schema = (
        StructType()
        .add("records", ArrayType(StructType(fields)))
        .add(_END_SENTINEL, "boolean")
    )
    return F.from_json(
        _wrap_in_envelope(text),
        envelope_schema.add("corrupt", "string"),
        _STRICT_JSON_OPTIONS,
    )


def is_valid_json_document(document: Column, schema: StructType) -> Column:
    """Check whether the document is one complete array of objects whose values match the types in ``schema``."""

    def matches_schema(record: Column) -> Column:
        condition = record.isNotNull()
        for field in schema:
            if field.dataType == StringType():
                value = record[field.name]
                condition &= value.isNull() | F.schema_of_variant(value).isin(
                    "STRING", "VOID"
                )
        return condition

    is_valid = (
        document["corrupt"].isNull()
        & document[_END_SENTINEL]
        & F.forall(document["records"], matches_schema)
    )
    return F.coalesce(is_valid, F.lit(False))


def extract_json_records(document: Column, schema: StructType) -> Column:
    """Return the document's records as an array of ``schema`` structs, or null if the document is invalid."""
    return F.when(
        is_valid_json_document(document, schema),
        document["records"].cast(ArrayType(schema)),
    )

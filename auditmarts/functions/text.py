"""Clean free text and derive names and codes from string columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from auditmarts.functions.columns import map_value

# Free-text columns to strip CJK ideographs from, and the Unicode blocks to match.
FREE_TEXT_COLUMNS = ("finding_title", "action_description", "change_comment")
CJK_IDEOGRAPHS = r"[\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}]"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether ``pattern`` matches all of ``text``, with ``.`` also matching line breaks (DOTALL)."""
    return text.rlike(rf"(?s)\A(?:{pattern})\z")


def strip_cjk(text: Column) -> Column:
    """Remove CJK ideographs, preserving kana, punctuation and surrounding whitespace."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, text).otherwise(F.regexp_replace(text, CJK_IDEOGRAPHS, ""))


def remap_codes(code: Column, mapping: Mapping[str, str]) -> Column:
    """Apply ``mapping`` in a single pass, leaving unmapped codes unchanged."""
    return F.coalesce(map_value(code, mapping), code)


def full_name(first_name: Column, last_name: Column) -> Column:
    """Join the non-null name parts with a space, returning null if both are null."""
    return F.when(
        first_name.isNotNull() | last_name.isNotNull(),
        F.concat_ws(" ", first_name, last_name),
    )


def username_from_email(email: Column) -> Column:
    """Derive an uppercase username from the letters, digits and underscores before an email's last ``@``.

    Return null if there is no ``@`` or the result is empty.
    """
    local_part = F.regexp_extract(email, r"(?s)\A(.*)@", 1)
    return F.nullif(
        F.upper(F.regexp_replace(local_part, r"[^\p{L}\p{N}_]", "")), F.lit("")
    )

"""Convert the source systems' various flag encodings to booleans."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_set(flag: Column) -> Column:
    """Check whether ``flag`` is true or a nonzero integer, treating null as false."""
    return F.coalesce(flag.cast("boolean"), F.lit(False))


def number_flag(number: Column) -> Column:
    """Check whether the integer part of a number is nonzero (0.9 is false). Nulls are preserved."""
    return (number >= 1) | (number <= -1)


def text_flag(text: Column) -> Column:
    """Check whether an integer string of any length is nonzero. Return null for any other string."""
    return F.when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.rlike("[1-9]"))


def word_flag(text: Column) -> Column:
    """Parse ``true`` or ``false`` (case-insensitive) as a boolean. Return null for any other string."""
    return F.when(text.rlike(r"\A(?i:true)\z"), True).when(
        text.rlike(r"\A(?i:false)\z"), False
    )

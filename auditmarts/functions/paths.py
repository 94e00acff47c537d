"""Materialized paths such as ``' 004. 001. 017'``, where each dot-separated segment is a space and three digits."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from auditmarts.functions.columns import map_value
from auditmarts.functions.text import is_full_match

SEPARATOR = "."
DIVISION_WIDTH = 4
BUSINESS_UNIT_WIDTH = 9

# Division labels, keyed by the number in the first path segment.
DIVISIONS = {
    1: "GFPS",
    2: "GFCS",
    3: "GFMS",
    4: "CORP",
    5: "NonStandard",
    6: "GFUP",
    11: "GFPS[IT]",
    12: "GFCS[IT]",
    13: "GFMS[IT]",
    14: "CORP[IT]",
    15: "NonStandard[IT]",
}
NO_DIVISION = "no_division"


def classify_division(
    path: Column, labels: Mapping[int, str] = DIVISIONS, default: str = NO_DIVISION
) -> Column:
    """Return the division label for a path, or ``default`` if the path is unknown, malformed or null."""
    division_code = F.trim(F.substring(path, 1, DIVISION_WIDTH))
    division_number = F.when(
        is_full_match(division_code, "[0-9]+"), division_code.try_cast("int")
    )
    return F.coalesce(map_value(division_number, labels), F.lit(default))


def business_unit_path(path: Column) -> Column:
    return F.substring(path, 1, BUSINESS_UNIT_WIDTH)


def segment(ordinal: Column) -> Column:
    """Format a sibling ordinal as a path segment, returning null if it is outside 0-999."""
    return F.when(
        ordinal.between(0, 999),
        F.concat(F.lit(" "), F.lpad(ordinal.cast("string"), 3, "0")),
    )


def is_segment(text: Column) -> Column:
    return is_full_match(text, " [0-9]{3}")


def ancestor_paths(path: Column) -> Column:
    """Return an array of ancestor paths, starting at the root and ending with the path itself.

    This allows descendant-or-self lookups to use an equi-join.
    """
    levels = F.sequence(F.lit(1), F.array_size(F.split(path, r"\.")))
    return F.transform(
        levels,
        lambda level: F.call_function("substring_index", path, F.lit(SEPARATOR), level),
    )

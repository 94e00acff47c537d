"""Small helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col(quote_identifier(name))


def map_value(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small static mapping, returning null if it is missing."""
    if not mapping:
        return F.lit(None)
    return F.try_element_at(
        F.create_map(*[F.lit(item) for pair in mapping.items() for item in pair]), key
    )


def pushdown_barrier(*columns: Column | str) -> Column:
    """Project columns through a generator so downstream operations don't recompute them.

    Predicate pushdown inlines a projected expression everywhere the filter references it. Spark can't
    push a filter on a generator's output below the generator.
    """
    return F.inline(F.array(F.struct(*columns)))

"""Consistency checks.

The ``check_*`` functions return the offending keys or rows, for whoever has to repair the data. The
``*_verdict`` functions return a single summary row, for jobs that decide whether to publish.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditmarts.functions.columns import column_named
from auditmarts.operators.joins import lookup_join, union_all

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CheckResult:
    check_name: str
    rows_checked: int
    violations: int
    max_group: int | None
    passed: bool


class CheckFailed(RuntimeError):
    """Some checks did not pass; ``names`` lists them."""

    def __init__(self, names: Sequence[str]):
        super().__init__(f"failed checks: {', '.join(names)}")
        self.names = tuple(names)


def count_rows_by_key(
    rows: DataFrame, keys: Sequence[str], *measures: Column
) -> DataFrame:
    """Each combination of ``keys``, nulls being equal, with its ``row_count`` and further aggregates."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"), *measures)


def max_group_size(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row whose ``max_row_count`` is the size of the largest group, null without rows."""
    return count_rows_by_key(rows, keys).agg(F.max("row_count").alias("max_row_count"))


def sort_by_row_count_desc(groups: DataFrame) -> DataFrame:
    """Sort by ``row_count``. Most groups tie, so a hash spreads the ties over the sorting tasks."""
    return groups.orderBy(F.desc("row_count"), F.xxhash64(*groups.columns))


def check_composite_key(
    rows: DataFrame, keys: Sequence[str], *measures: Column
) -> DataFrame:
    """The combinations of ``keys`` that occur more than once; nulls group together."""
    return count_rows_by_key(rows, keys, *measures).where(F.col("row_count") > 1)


def check_unique_key(rows: DataFrame, key: str, *measures: Column) -> DataFrame:
    """The non-null values of ``key`` that occur more than once."""
    return check_composite_key(rows.where(F.col(key).isNotNull()), [key], *measures)


def check_duplicate_rows(
    rows: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """The rows that are equal in ``columns``, by default in all, the most repeated first."""
    return sort_by_row_count_desc(check_composite_key(rows, columns or rows.columns))


def flag_invalid_key_length(rows: DataFrame, key: str, length: int) -> DataFrame:
    """All rows with a flag ``wrong_length``, set where the key is neither null nor that long."""
    return rows.withColumn(
        "wrong_length", F.coalesce(F.length(key) != length, F.lit(False))
    )


def flag_duplicate_rows(
    rows: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """All rows with a flag ``surplus``, set on all but the first of each key; null keys are equal."""
    repeated = check_composite_key(rows, keys, F.min(order_by).alias("_first")).drop(
        "row_count"
    )
    later = F.coalesce(F.col(order_by) > F.col("_first"), F.lit(False))
    return (
        lookup_join(rows, repeated, keys, nulls_match=True)
        .withColumn("surplus", later)
        .drop("_first")
    )


def check_unique_keys(
    name: str, rows: DataFrame, keys: Sequence[str], require_rows: bool = False
) -> DataFrame:
    """Passes if no combination of ``keys`` repeats; each one that does is a violation."""
    size = F.col("row_count")
    totals = count_rows_by_key(rows, keys).agg(
        F.coalesce(F.sum(size), F.lit(0)).alias("rows_checked"),
        F.count_if(size > 1).alias("violations"),
        F.max(size).alias("max_group"),
    )
    return _build_check_result(name, totals, require_rows)


def check_distinct_rows(name: str, rows: DataFrame) -> DataFrame:
    """Passes if no row repeats. Wide rows are compared by a 128-bit digest, so only that is shuffled.

    Equal rows always share their digest, so no repeat can slip through.
    """
    # Hashing skips nulls, so where they stand is hashed as well.
    cells = [
        part
        for column in map(column_named, rows.columns)
        for part in (column, column.isNull())
    ]
    digests = rows.select(
        [F.xxhash64(F.lit(half), *cells).alias(f"half_{half}") for half in (1, 2)]
    )
    return check_unique_keys(name, digests, digests.columns)


def check_rule(
    name: str, rows: DataFrame, broken: Column, require_rows: bool = False
) -> DataFrame:
    """Passes if ``broken`` is true for no row; each row for which it is true is a violation."""
    totals = rows.agg(
        F.count(F.lit(1)).alias("rows_checked"),
        F.count_if(broken).alias("violations"),
        F.lit(None).cast("long").alias("max_group"),
    )
    return _build_check_result(name, totals, require_rows)


def evaluate(verdicts: Sequence[DataFrame]) -> list[CheckResult]:
    """Compute all verdicts in one action, so that a failing check never hides the ones after it."""
    results = (
        [CheckResult(**row.asDict()) for row in union_all(verdicts).collect()]
        if verdicts
        else []
    )
    for result in results:
        log.log(logging.INFO if result.passed else logging.WARNING, "%s", result)
    return results


def get_failed_check_names(results: Sequence[CheckResult]) -> tuple[str, ...]:
    return tuple(result.check_name for result in results if not result.passed)


def require_checks_pass(verdicts: Sequence[DataFrame]) -> None:
    """Raise ``CheckFailed`` unless every verdict passes."""
    if failed := get_failed_check_names(evaluate(verdicts)):
        raise CheckFailed(failed)


def _build_check_result(name: str, totals: DataFrame, require_rows: bool) -> DataFrame:
    passed = (F.col("violations") == 0) & (F.col("rows_checked") >= int(require_rows))
    return totals.select(F.lit(name).alias("check_name"), "*", passed.alias("passed"))

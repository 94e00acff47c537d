"""Strict CSV reader: splits plain text files into records and casts their fields to a schema."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from auditmarts.functions import records
from auditmarts.functions.columns import column_named, pushdown_barrier
from auditmarts.operators.joins import lookup_join
from auditmarts.sources.files import path_below, scan_matching_files
from auditmarts.sources.storage import Location


def read_csv_records(
    spark: SparkSession, folder: str, pattern: str = ".*"
) -> DataFrame:
    """Return ``file_path``, ``record_no`` and ``content`` for every record in the files matching ``pattern``.

    A record ends at an unquoted LF or CRLF. Whether a line starts inside quotes depends on all preceding lines.
    To still read large files in parallel, each split is summarized for both initial quote states, and only these
    summaries are processed sequentially.
    """
    raw_lines = scan_matching_files(
        spark, folder, "text", "value string", pattern, lineSep="\n"
    )
    lines = raw_lines.select(
        path_below(Location(spark, folder)).alias("file_path"),
        F.col("_metadata.file_block_start").alias("split"),
        # The lower 33 bits are the row number within a task, so they are stable across scans of a split.
        (F.monotonically_increasing_id() % 2**33).alias("line"),
        "value",
    )
    ends_in_quotes = [
        records.has_unclosed_csv_quote(F.concat(F.lit(prefix), "value"))
        for prefix in ("", '"')
    ]
    split_window = Window.partitionBy("file_path", "split").orderBy("line")
    lines = _compose_quote_states(
        lines.withColumn(
            "exits", F.array(*(flag.cast("int") for flag in ends_in_quotes))
        ),
        split_window,
    )

    record_counts = F.array(
        *(F.count_if(F.col("exits")[state] == 0) for state in (0, 1))
    ).alias("ended")
    file_window = Window.partitionBy("file_path").orderBy("split")
    splits = _compose_quote_states(
        lines.groupBy("file_path", "split").agg(
            F.max_by("exits", "line").alias("exits"), record_counts
        ),
        file_window,
    )
    splits = splits.withColumn(
        "entry", F.lag(F.col("exits")[0], default=0).over(file_window)
    )
    splits = splits.select(
        "file_path",
        "split",
        "entry",
        _sum_before(F.get("ended", "entry"), file_window).alias("before"),
    )

    is_record_end = F.get("exits", "entry") == 0
    text = F.when(is_record_end, F.regexp_replace("value", r"\r\z", "")).otherwise(
        F.col("value")
    )
    numbered_lines = lookup_join(lines, splits, ["file_path", "split"]).select(
        "file_path",
        (
            F.col("before") + _sum_before(is_record_end.cast("long"), split_window) + 1
        ).alias("record_no"),
        F.struct("split", "line", text.alias("text")).alias("part"),
    )
    content = F.array_join(F.sort_array(F.collect_list("part"))["text"], "\n")
    return numbered_lines.groupBy("file_path", "record_no").agg(
        content.alias("content")
    )


def parse_csv_records(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``content`` by position into a ``fields`` struct, and add a rejection ``reason`` (null if valid).

    The reason is the first failed check: 'quoting', 'field_count', or the name of a field that can't be cast.
    """
    content = F.col("content")
    raw_fields = F.col("written")
    values = [
        records.csv_value(F.get(raw_fields, position))
        for position in range(len(schema))
    ]
    fields = F.struct(
        *(
            records.cast_csv_field(value, f.dataType).alias(f.name)
            for value, f in zip(values, schema)
        )
    )
    reason = F.when(~records.has_valid_csv_quoting(content, raw_fields), "quoting")
    reason = reason.when(F.array_size(raw_fields) != len(schema), "field_count")
    for value, field in zip(values, schema):
        if field.dataType != StringType():
            reason = reason.when(
                F.col("fields")[field.name].isNull() & (value != ""), field.name
            )
    parsed = df.withColumn("written", records.split_csv_fields(content)).withColumn(
        "fields", fields
    )
    return parsed.select(
        *map(column_named, df.columns),
        pushdown_barrier("fields", reason.alias("reason"))
    )


def _compose_quote_states(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's ``exits`` with the composition of all quote state transitions up to and including it.

    ``exits`` holds the end states for starting outside and inside quotes. A transition preserves, toggles or sets
    the state, so the result is the most recently set state, flipped once for each later toggle.
    """
    from_unquoted = F.col("exits")[0]
    from_quoted = F.col("exits")[1]
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    with_toggles = transitions.withColumn(
        "swaps", F.count_if(from_unquoted > from_quoted).over(running_window)
    )
    last_set = F.last(
        F.when(from_unquoted == from_quoted, from_unquoted - F.col("swaps")),
        ignorenulls=True,
    ).over(running_window)
    end_states = [
        F.pmod(F.coalesce("last_set", F.lit(state)) + F.col("swaps"), F.lit(2)).cast(
            "int"
        )
        for state in (0, 1)
    ]
    return (
        with_toggles.withColumn("last_set", last_set)
        .withColumn("exits", F.array(*end_states))
        .drop("swaps", "last_set")
    )


def _sum_before(value: Column, window: WindowSpec) -> Column:
    return F.zeroifnull(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )

"""Exact substring deduplication across documents, using a tiered suffix array index.

Suffixes are sharded by anchor so that identical substrings go to the same task. Suffixes whose anchor occurs in
only one document cannot match and are filtered out before the shuffle. Each shard processes its pieces in batches,
in document order: it builds a suffix array for the batch, merge-scans it against the existing levels, and inserts
it as a new level. Hashes are only used for partitioning; matches are always confirmed by comparing bytes.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditmarts.llm import arrays
from auditmarts.llm.anchors import (
    MAX_WINDOW,
    MIN_WINDOW,
    Pieces,
    split_into_pieces,
    find_shared_anchors,
)
from auditmarts.llm.runtime import (
    Batches,
    Workspace,
    make_arrow_udf,
    compute_task_count,
    unique_column_name,
    with_struct_fields,
)
from auditmarts.llm.suffix_levels import TieredSuffixIndex
from auditmarts.operators.joins import lookup_join

_SPAN_SCHEMA = "doc_id long, variant int, start int, end int"
_REMOVAL_SCHEMA = "removed array<struct<start: int, end: int>>, kept binary"


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning and batching settings. These do not affect the result.

    Each shard covers ``shard_bytes`` of text and processes ``batch_pieces`` pieces at a time. To limit skew, the
    suffixes of anchors with more than ``hot_uses`` occurrences are distributed individually across all shards.
    """

    shard_bytes: int = 8 << 20
    batch_pieces: int = 4096
    hot_uses: int = 20_000


def find_duplicate_spans(
    docs: DataFrame, min_bytes: int = 50, config: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Add ``removed`` (maximal byte ranges that duplicate earlier text) and ``kept`` (the remaining bytes).

    A UTF-8 byte is removed if it lies in a substring of ``min_bytes`` that also occurs in a document with a smaller
    ``doc_id``. Matching uses the original input, and duplicates within one document are kept. Null text is treated
    as empty. Rows with the same id are not matched against each other; rows with a null id are excluded from
    matching and keep all their bytes. Existing ``removed`` and ``kept`` columns are replaced; others pass through.
    """
    joined, spans_col = _with_spans(docs, min_bytes, config)
    return with_struct_fields(
        joined,
        make_arrow_udf(partial(_remove_spans, False), _REMOVAL_SCHEMA)(
            _text(), spans_col
        ),
    ).drop(spans_col)


def strip_duplicate_spans(
    docs: DataFrame, min_bytes: int = 50, config: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Return ``docs`` with the ranges found by ``find_duplicate_spans`` removed from ``text``.

    A character is removed only if all its bytes are duplicates. Documents reduced to whitespace are dropped.
    Documents with nothing to remove, including null and empty ones, pass through unchanged.
    """
    joined, spans_col = _with_spans(docs, min_bytes, config)
    kept_col = unique_column_name(joined, "kept")
    stripped = joined.withColumn(
        kept_col,
        make_arrow_udf(partial(_remove_spans, True), _REMOVAL_SCHEMA)(
            _text(), spans_col
        )["kept"].cast("string"),
    )
    remaining = stripped.where(F.col(spans_col).isNull() | F.col(kept_col).rlike(r"\S"))
    return remaining.withColumn(
        "text", F.when(_text().isNotNull(), F.col(kept_col))
    ).drop(kept_col, spans_col)


def _text() -> Column:
    return F.col("text").cast("string")


def _with_spans(
    docs: DataFrame, window: int, config: ShardingConfig
) -> tuple[DataFrame, str]:
    """Return ``docs`` with a column of possibly overlapping matched spans, along with that column's name."""
    if not MIN_WINDOW <= window <= MAX_WINDOW:
        raise ValueError(f"min_bytes must be from {MIN_WINDOW} to {MAX_WINDOW}")
    temp_cols = [
        unique_column_name(docs, name) for name in ("matched_id", "variant", "spans")
    ]
    matches = _find_matched_spans(docs, window, config).toDF(*temp_cols)
    join_condition = [
        F.col("doc_id") == F.col(temp_cols[0]),
        F.hash(_text()) == F.col(temp_cols[1]),
    ]
    return docs.join(matches, join_condition, "left").drop(*temp_cols[:2]), temp_cols[2]


def _find_matched_spans(
    docs: DataFrame, window: int, config: ShardingConfig
) -> DataFrame:
    # The variant hash distinguishes different texts with the same doc_id.
    texts = docs.select(
        F.col("doc_id").cast("long"), F.hash(_text()).alias("variant"), _text()
    )
    texts = texts.where(
        F.col("doc_id").isNotNull() & (F.octet_length("text") >= window)
    )
    with Workspace(docs.sparkSession, "suffixes") as workspace:
        flagged = workspace.table(_flag_exact_duplicates(texts, workspace))
        (total_bytes,) = (
            flagged.where(~F.col("is_copy")).agg(F.zeroifnull(F.sum("end"))).first()
        )
        shards = compute_task_count(workspace.spark, total_bytes, config.shard_bytes)
        duplicate_ids = workspace.table(
            flagged.groupBy("doc_id")
            .agg(F.bool_and("is_copy").alias("is_copy"))
            .where("is_copy")
        )
        originals = texts.join(duplicate_ids, "doc_id", "left_anti")
        shared_anchors = find_shared_anchors(
            originals.sortWithinPartitions("doc_id", "variant"),
            window,
            shards,
            config.hot_uses,
        )
        candidates = originals.join(shared_anchors, "doc_id").sortWithinPartitions(
            "doc_id", "variant"
        )
        pieces = candidates.mapInArrow(
            partial(_route_pieces_to_shards, window, shards),
            f"{_SPAN_SCHEMA}, piece binary, shard int",
        )
        # Materialise the pieces to release upstream shuffle files and free disk space for the next shuffle.
        sorted_pieces = (
            workspace.table(pieces)
            .repartitionById(shards, "shard")
            .sortWithinPartitions("doc_id")
        )
        spans = sorted_pieces.mapInArrow(
            partial(_search_shard, window, config.batch_pieces), _SPAN_SCHEMA
        )
        full_text_spans = flagged.where("is_copy").select(
            "doc_id", "variant", F.lit(0).alias("start"), "end"
        )
        by_text = (
            spans.unionByName(full_text_spans)
            .repartition("doc_id")
            .groupBy("doc_id", "variant")
        )
        return workspace.result(
            by_text.agg(F.collect_list(F.struct("start", "end")).alias("spans"))
        )


def _flag_exact_duplicates(texts: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each text's byte length as ``end``, with ``is_copy`` set on later duplicates, which need no search."""
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    digests = workspace.table(
        texts.select("doc_id", "variant", F.octet_length("text").alias("end"), digest)
    )
    with_first_id = lookup_join(
        digests, digests.groupBy("digest").agg(F.min("doc_id").alias("first")), "digest"
    )
    return with_first_id.select(
        "doc_id", "variant", "end", (F.col("doc_id") > F.col("first")).alias("is_copy")
    )


def _route_pieces_to_shards(window: int, shards: int, batches: Batches) -> Batches:
    """Assign a shard to each piece that has a shared anchor.

    A piece that also occurs in an earlier document of the batch is a known match and is emitted without its bytes.
    """
    for batch in batches:
        content, bounds = arrays.flatten_bytes(batch["text"])
        pieces = split_into_pieces(content, bounds, window, shards)
        pieces = pieces.where(_is_in_lists(pieces.anchors, batch["anchors"]))
        doc_ids = batch["doc_id"].to_numpy()[pieces.rows]
        texts = _extract_piece_bytes(pieces, content, window)
        is_matched = doc_ids > doc_ids[pc.index_in(texts, texts).to_numpy()]
        is_hot = _is_in_lists(pieces.anchors, batch["hot"]) & ~is_matched
        is_regular = ~is_matched & ~is_hot

        def build_batch(
            selected: Pieces, piece_bytes: pa.Array, shard_keys: np.ndarray
        ) -> pa.RecordBatch:
            starts = selected.starts - bounds[selected.rows]
            spans = _build_span_batch(
                batch, selected.rows, starts, starts + selected.windows + window - 1
            )
            return spans.append_column("piece", piece_bytes).append_column(
                "shard", pa.array(shard_keys % shards, pa.int32())
            )

        yield build_batch(
            pieces.where(is_regular),
            texts.filter(is_regular),
            pieces.anchors[is_regular] >> 32,
        )
        yield build_batch(
            pieces.where(is_matched),
            pa.nulls(is_matched.sum(), pa.binary()),
            arrays.mix64(doc_ids[is_matched].view("u8")),
        )
        hot_windows = _explode_windows(pieces.where(is_hot))
        hashes = arrays.hash_spans(
            content, hot_windows.starts, hot_windows.windows + window - 1
        )
        yield build_batch(
            hot_windows, _extract_piece_bytes(hot_windows, content, window), hashes
        )


def _is_in_lists(anchors: np.ndarray, lists: pa.Array) -> np.ndarray:
    return pc.is_in(anchors, lists.flatten()).to_numpy(zero_copy_only=False)


def _explode_windows(pieces: Pieces) -> Pieces:
    rows = np.repeat(pieces.rows, pieces.windows)
    anchors = np.repeat(pieces.anchors, pieces.windows)
    return Pieces(
        rows, arrays.ranges(pieces.starts, pieces.windows), np.ones_like(rows), anchors
    )


def _extract_piece_bytes(pieces: Pieces, content: np.ndarray, window: int) -> pa.Array:
    lengths = pieces.windows + window - 1
    max_length = lengths.max(initial=1)
    padded = sliding_window_view(np.pad(content, (0, max_length)), max_length)[
        pieces.starts
    ]
    return arrays.binary_column(
        padded[np.arange(max_length) < lengths[:, None]],
        arrays.lengths_to_bounds(lengths),
    )


def _build_span_batch(
    batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    doc_keys = batch.select(["doc_id", "variant"]).take(rows)
    return doc_keys.append_column("start", pa.array(starts, pa.int32())).append_column(
        "end", pa.array(ends, pa.int32())
    )


def _search_shard(window: int, batch_pieces: int, batches: Batches) -> Batches:
    index = TieredSuffixIndex(window)
    for input_batch in batches:
        yield input_batch.filter(input_batch["piece"].is_null()).select(
            ["doc_id", "variant", "start", "end"]
        )
        pending = input_batch.filter(input_batch["piece"].is_valid())
        for offset in range(0, len(pending), batch_pieces):
            batch = pending.slice(offset, batch_pieces)
            content, bounds = arrays.flatten_bytes(batch["piece"])
            positions = index.add(content, bounds, batch["doc_id"].to_numpy())
            runs = arrays.run_bounds(positions - np.arange(len(positions)))
            rows = np.searchsorted(bounds, positions[runs[:-1]], "right") - 1
            starts = (
                batch["start"].to_numpy()[rows] + positions[runs[:-1]] - bounds[rows]
            )
            yield _build_span_batch(
                batch, rows, starts, starts + np.diff(runs) + window - 1
            )


def _remove_spans(whole_characters: bool, texts: pa.Array, spans: pa.Array) -> pa.Array:
    content, bounds = arrays.flatten_bytes(texts)
    rows, starts, ends = _merge_spans(spans, bounds)
    if whole_characters:
        is_continuation = np.append(content & 0xC0 == 0x80, False)
        for _ in range(3):
            starts = starts + is_continuation[starts]
            ends = ends - is_continuation[ends]
    segment_lengths = np.diff(
        np.stack([starts, ends], axis=1).ravel(), prepend=0, append=len(content)
    )
    kept_bytes = content[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    span_bounds = np.searchsorted(rows, np.arange(len(bounds)))
    start, end = (np.stack([starts, ends]) - bounds[rows]).astype(np.int32)
    return arrays.struct_column(
        removed=arrays.list_column(
            arrays.struct_column(start=start, end=end), span_bounds
        ),
        kept=arrays.binary_column(
            kept_bytes, bounds - arrays.lengths_to_bounds(ends - starts)[span_bounds]
        ),
    )


def _merge_spans(
    spans: pa.Array, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their row indices and batch-relative start and end offsets."""
    values, span_bounds = arrays.flatten_values(spans)
    rows = arrays.rows_of(span_bounds)
    # Shift each row by one extra position so that spans from adjacent texts are not merged.
    starts, ends = (
        np.sort(values.field(name).to_numpy() + bounds[rows] + rows)
        for name in ("start", "end")
    )
    gaps = np.ones(len(rows) + 1, bool)
    gaps[1:-1] = starts[1:] > ends[:-1]
    rows = rows[gaps[:-1]]
    return rows, starts[gaps[:-1]] - rows, ends[gaps[1:]] - rows

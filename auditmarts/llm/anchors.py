"""Minimizer-based text chunking, which assigns identical windows to pieces with the same anchor.

A *window* is a substring of the minimum length that counts as a duplicate. Its *anchor* (minimizer) is the
half-length substring with the lowest prefix hash, so it depends only on the window's own bytes. Consecutive windows
usually share an anchor, and each such run forms a *piece*. A window can only be duplicated across documents if its
anchor is too.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditmarts.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    hash_spans,
    list_column,
    mix64,
    run_bounds,
    sliding_view,
    sorted_distinct,
)
from auditmarts.llm.runtime import Batches
from auditmarts.operators.joins import lookup_join

MIN_WINDOW, MAX_WINDOW = 16, 1 << 15

# Sized so that a hash and a position within the block can be packed into 32 bits.
_BLOCK_SIZE = 1 << 15
_MAX_BUFFERED_COUNTS = 1 << 20


class Pieces(NamedTuple):
    """Parallel arrays holding each piece's row index, starting byte offset in the batch, window count and anchor."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    def where(self, mask: np.ndarray) -> "Pieces":
        return Pieces(*(field[mask] for field in self))


def split_into_pieces(
    content: np.ndarray, bounds: np.ndarray, window: int, shards: int
) -> Pieces:
    """Split a batch of texts into pieces. Each anchor packs a shard id (high bits) and a hash (low 32 bits)."""
    run_starts, anchor_positions = np.hstack(
        [np.zeros((2, 0), np.int64), *_find_anchor_changes(content, window)]
    )
    window_ends = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    split_points = sorted_distinct(np.concatenate([run_starts, bounds, window_ends]))
    rows = np.searchsorted(bounds, split_points[:-1], "right") - 1
    in_bounds = split_points[:-1] < window_ends[rows]
    starts = split_points[:-1][in_bounds]
    anchor_positions = anchor_positions[
        np.searchsorted(run_starts, starts, "right") - 1
    ]
    hashes = hash_spans(
        content, anchor_positions, np.full(len(anchor_positions), window // 2)
    )
    return Pieces(
        rows[in_bounds],
        starts,
        np.diff(split_points)[in_bounds],
        (hashes % np.uint64(shards << 32)).view(np.int64),
    )


def _find_anchor_changes(content: np.ndarray, window: int) -> Iterator[np.ndarray]:
    """Yield, per block, the window offsets where the anchor changes and the new anchor positions."""
    num_candidates = window - window // 2 + 1
    words = sliding_view(content, "<u8")
    for block_start in range(0, len(content) - window + 1, _BLOCK_SIZE):
        count = (
            min(_BLOCK_SIZE, len(content) - window + 1 - block_start)
            + num_candidates
            - 1
        )
        hashes = (words[block_start : block_start + count] * GOLDEN_RATIO_64).view(
            np.uint32
        )[1::2]
        rolling_min = hashes & np.uint32(0xFFFF0000) | np.arange(count, dtype=np.uint32)
        width = 1
        while step := min(width, num_candidates - width):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        changes = run_bounds(rolling_min)[:-1]
        yield block_start + np.stack([changes, rolling_min[changes] & 0xFFFF])


def find_shared_anchors(
    texts: DataFrame, window: int, shards: int, hot_key_threshold: int
) -> DataFrame:
    """Return the ``anchors`` that each ``doc_id`` shares with another document.

    The ``hot`` column lists those with more than ``hot_key_threshold`` occurrences.
    ``texts`` must be sorted within partitions so that a retried task produces the same batches.
    """
    packed_schema = "route int, shard long, settled boolean, anchors array<int>, docs array<long>, uses array<long>"
    partial_counts = texts.select("doc_id", "text").mapInArrow(
        partial(_count_batch_anchors, window, shards), packed_schema
    )
    shared_df = partial_counts.repartitionById(shards, "route").mapInArrow(
        _count_shard_anchors, "anchor long, doc_id long, uses long"
    )
    hot_anchors = (
        shared_df.where(F.col("uses") > hot_key_threshold)
        .select("anchor", F.col("anchor").alias("hot"))
        .distinct()
    )
    flagged_df = lookup_join(shared_df.drop("uses"), hot_anchors, "anchor").repartition(
        "doc_id"
    )
    return flagged_df.groupBy("doc_id").agg(
        F.collect_list("anchor").alias("anchors"), F.collect_list("hot").alias("hot")
    )


def _aggregate_anchor_counts(
    anchor_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one aggregated entry per anchor, and the entries whose anchor is shared, with its total count.

    ``anchor_counts`` has three rows: anchor, document id and occurrence count. A negative count flags an anchor
    already known to be shared across documents.
    """
    order = np.argsort(anchor_counts[0])
    anchors, doc_ids, counts = anchor_counts[:, order]
    bounds = run_bounds(anchors)
    run_starts = bounds[:-1]
    run_lengths = np.diff(bounds)
    is_shared = np.logical_or.reduceat(
        (counts < 0) | (doc_ids != np.repeat(doc_ids[run_starts], run_lengths)),
        run_starts,
    )
    totals = np.add.reduceat(np.abs(counts), run_starts)
    entry_mask = np.repeat(is_shared, run_lengths)
    shared_entries = np.stack(
        [
            anchors[entry_mask],
            doc_ids[entry_mask],
            np.repeat(totals[is_shared], run_lengths[is_shared]),
        ]
    )
    # Preserve the input order so that the document ids compress well.
    signed_totals = np.zeros(len(order), np.int64)
    signed_totals[order[run_starts]] = np.where(is_shared, -totals, totals)
    keep_mask = signed_totals != 0
    return (
        np.stack(
            [
                anchor_counts[0][keep_mask],
                anchor_counts[1][keep_mask],
                signed_totals[keep_mask],
            ]
        ),
        shared_entries,
    )


def _count_batch_anchors(window: int, shards: int, batches: Batches) -> Batches:
    """Pre-aggregate counts map-side, so that each anchor is sent to its shard once per batch.

    Entries already known to be shared within the batch can be routed to any partition.
    """
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        pieces = split_into_pieces(*flatten_bytes(batch["text"]), window, shards)
        anchor_counts, shared_entries = _aggregate_anchor_counts(
            np.stack([pieces.anchors, doc_ids[pieces.rows], np.ones_like(pieces.rows)])
        )
        yield _pack_counts(anchor_counts, False, 0, shards)
        yield _pack_counts(
            shared_entries,
            True,
            int(mix64(doc_ids[:1].view(np.uint64))[0]) % shards,
            shards,
        )


def _pack_counts(
    anchor_counts: np.ndarray, is_resolved: bool, salt: int, shards: int
) -> pa.RecordBatch:
    anchors, doc_ids, counts = anchor_counts[
        :,
        np.argsort(
            (anchor_counts[0] >> 32).astype(np.min_scalar_type(shards)), kind="stable"
        ),
    ]
    bounds = run_bounds(anchors >> 32)
    shard_ids = anchors[bounds[:-1]] >> 32
    columns = {
        "route": ((shard_ids + salt) % shards).astype(np.int32),
        "shard": shard_ids,
    }
    list_fields = {"anchors": anchors.astype(np.int32), "docs": doc_ids, "uses": counts}
    columns["settled"] = np.full(len(shard_ids), is_resolved)
    return pa.record_batch(
        columns
        | {name: list_column(values, bounds) for name, values in list_fields.items()}
    )


def _unpack_counts(batch: pa.RecordBatch) -> np.ndarray:
    anchors, doc_ids, counts = (
        batch[name].flatten().to_numpy() for name in ("anchors", "docs", "uses")
    )
    shard_ids = np.repeat(
        batch["shard"].to_numpy(), batch["anchors"].value_lengths().to_numpy()
    )
    return np.stack([shard_ids << 32 | anchors.view(np.uint32), doc_ids, counts])


def _count_shard_anchors(batches: Batches) -> Batches:
    def to_record_batch(entries: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(list(entries), names=["anchor", "doc_id", "uses"])

    buffered_counts, num_pending = [], 0
    for batch in batches:
        is_resolved = batch["settled"].to_numpy(zero_copy_only=False)
        yield to_record_batch(_unpack_counts(batch.filter(is_resolved)))
        buffered_counts.append(_unpack_counts(batch.filter(~is_resolved)))
        num_pending += buffered_counts[-1].shape[1]
        if num_pending > _MAX_BUFFERED_COUNTS:
            anchor_counts, shared_entries = _aggregate_anchor_counts(
                np.hstack(buffered_counts)
            )
            buffered_counts, num_pending = [anchor_counts], 0
            yield to_record_batch(shared_entries)
    if num_pending:
        yield to_record_batch(_aggregate_anchor_counts(np.hstack(buffered_counts))[1])

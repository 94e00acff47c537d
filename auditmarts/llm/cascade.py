"""Bloom filter cascade for exact set membership over a known universe of keys.

The first level stores the member keys. The second stores the first level's false positives from the rest of the
universe, the third stores the member keys that are false positives in the second, and so on until a level has no
false positives. The first level that rejects a key determines the result: the key is a member if that level is
even-numbered, counting from one.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditmarts.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    flatten_bytes,
    flatten_values,
    hash_spans,
    list_column,
    mix64,
)
from auditmarts.llm.runtime import (
    Batches,
    Workspace,
    make_arrow_udf,
    merge_arrays,
    prepare_session,
)

# A level with n hash functions has a false positive rate of 1 in 2**n. Each level costs extra Spark jobs, so later
# levels use a few more bits per key than a space-optimal cascade would.
_LATER_LEVEL_HASHES = 4
_MAX_HASHES = 24


@dataclass(frozen=True)
class BloomLevel:
    """One Bloom filter in the cascade. Each level has its own hash ``seed``, so no two keys collide at every level."""

    seed: int
    hashes: int
    bits: np.ndarray

    def positions(self, keys: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the byte index and bit mask of every key, once per hash function."""
        content, bounds = flatten_bytes(keys)
        state = hash_spans(content, bounds[:-1], np.diff(bounds), self.seed)
        for _ in range(self.hashes):
            state += GOLDEN_RATIO_64
            byte_index, bit_index = np.divmod(
                mix64(state) % np.uint64(8 * len(self.bits)), np.uint64(8)
            )
            yield byte_index, np.uint8(1) << bit_index.astype(np.uint8)

    def admits(self, keys: pa.Array) -> np.ndarray:
        might_contain = np.ones(len(keys), bool)
        for byte_index, mask in self.positions(keys):
            might_contain &= self.bits[byte_index] & mask > 0
        return might_contain


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomLevel, ...]

    def lists(self, keys: pa.Array) -> np.ndarray:
        """Return a membership mask for ``keys``. Keys outside the universe may be false positives."""
        is_member = np.zeros(len(keys), bool)
        candidates = np.arange(len(keys))
        for level in self.levels:
            candidates = candidates[level.admits(keys.take(candidates))]
            is_member[candidates] = ~is_member[candidates]
        return is_member

    def listed_among(self, spark: SparkSession, keys: Column) -> Column:
        """Filter an array column of keys to the members of the set."""
        cascade_bc = prepare_session(spark).sparkContext.broadcast(self)

        def filter_members(key_lists: pa.Array) -> pa.Array:
            values, bounds = flatten_values(key_lists)
            is_member = cascade_bc.value.lists(values)
            return list_column(
                values.filter(is_member), lengths_to_bounds(is_member)[bounds]
            )

        return make_arrow_udf(filter_members, "array<string>")(keys)


def build_cascade(members: DataFrame, universe: DataFrame) -> BloomCascade:
    """Build a cascade from two DataFrames with a string column ``key``, ignoring nulls and duplicates.

    The first level is sized to produce about as many false positives as there are members, and those are the only
    non-members ever shuffled. The cascade uses a few bytes per member, regardless of key length.
    """
    with Workspace(members.sparkSession, "cascade") as workspace:
        included_keys, excluded_keys = (
            workspace.table(members.select("key").dropna().distinct()),
            universe.select("key").dropna(),
        )
        (universe_size,) = excluded_keys.agg(F.approx_count_distinct("key")).first()
        levels: list[BloomLevel] = []
        while num_keys := included_keys.count():
            num_hashes = (
                _LATER_LEVEL_HASHES
                if levels
                else min(int(math.log2(max(universe_size / num_keys, 2))), _MAX_HASHES)
            )
            levels.append(
                _build_level(included_keys, num_keys, num_hashes, seed=len(levels))
            )
            false_positives = _filter_by_level(excluded_keys, levels[-1])
            if len(levels) == 1:
                false_positives = false_positives.distinct().join(
                    included_keys, "key", "left_anti"
                )
            included_keys, excluded_keys = (
                workspace.table(false_positives),
                included_keys,
            )
        return BloomCascade(tuple(levels))


def _build_level(
    keys: DataFrame, num_keys: int, num_hashes: int, seed: int
) -> BloomLevel:
    num_bytes = math.ceil(num_keys * num_hashes / math.log(2) / 8)

    def set_bits(batches: Batches) -> np.ndarray:
        level = BloomLevel(seed, num_hashes, np.zeros(num_bytes, np.uint8))
        for batch in batches:
            for byte_index, mask in level.positions(batch["key"]):
                np.bitwise_or.at(level.bits, byte_index, mask)
        return level.bits

    return BloomLevel(
        seed,
        num_hashes,
        merge_arrays(keys, set_bits, np.zeros(num_bytes, np.uint8), np.bitwise_or),
    )


def _filter_by_level(keys: DataFrame, level: BloomLevel) -> DataFrame:
    level_bc = keys.sparkSession.sparkContext.broadcast(level)
    return keys.where(
        make_arrow_udf(
            lambda column: pa.array(level_bc.value.admits(column)), "boolean"
        )("key")
    )

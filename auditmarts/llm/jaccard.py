"""Near-duplicate detection using the exact Jaccard similarity of word shingles.

Unrelated texts have a distance close to 1 from each other and from any pivot sampled from the whole corpus, so
global pivots would replicate every text to every region. The initial regions are therefore built around documents
that share a rare shingle, so that every matching pair shares a region. ``voronoi`` then splits the regions and runs
the similarity join.

Shingles are compared by 64-bit hashes and whole sets by 128-bit fingerprints.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditmarts.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    list_column,
    mix64,
    ranges,
    sorted_distinct,
    struct_column,
)
from auditmarts.llm.components import connected_components
from auditmarts.llm.runtime import Workspace, make_arrow_udf
from auditmarts.llm.voronoi import similarity_join_regions
from auditmarts.llm.words import hash_whitespace_words
from auditmarts.operators.joins import lookup_join


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their ``width``-word shingle sets have a Jaccard similarity of at least ``percent``%."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the similarity must be from 1 to 100 percent"
            )

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of elements a set of ``size`` must share with any matching set."""
        return F.ceil(size * self.percent / 100)

    def witnesses(self, size: Column) -> Column:
        """Return how many of the elements shared with a matching set are guaranteed to be in the set's sample."""
        return F.least(F.ceil(size / 10) + 1, self.least_overlap(size))

    def sample_size(self, size: Column) -> Column:
        """Return the prefix length: how many of the set's smallest hashes make up its sample."""
        return size - self.least_overlap(size) + self.witnesses(size)


def cluster_near_duplicates(
    docs_df: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    region_load: int = 10**6,
) -> DataFrame:
    """Cluster near duplicates, returning one row per ``doc_id`` with ``n_shingles``, ``component_id`` and ``n_links``.

    ``component_id`` is the smallest id in the document's connected component, and ``n_links`` is the number of other
    documents it matches directly. Text is split on ASCII whitespace and only A to Z are lowercased. A text shorter
    than the shingle width becomes a single shingle; null texts and texts without words never match.
    Rows with a null id are dropped. For duplicate ids, the row with the most shingles is used.
    Other columns are ignored. ``region_load`` controls task size and does not affect the result.
    """
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).where("doc_id IS NOT NULL")
    with Workspace(docs_df.sparkSession, "jaccard") as workspace:
        sketches_df = workspace.table(_compute_sketches(texts_df, config))
        distinct_sets_df = (
            sketches_df.where("size > 0")
            .groupBy("fingerprint", "size")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("copies"),
                F.first("sample").alias("sample"),
            )
        )
        # Materialise this small result to release the samples' shuffle data before the texts are shuffled.
        candidate_keys_df = workspace.table(
            _filter_candidate_sets(distinct_sets_df, config).select(
                "doc_id", "copies", "fingerprint"
            )
        )
        candidates_df = workspace.table(
            _build_full_sets(texts_df, candidate_keys_df, config)
        )
        profiles_df = workspace.table(
            _build_shared_token_profiles(candidates_df, config)
        )
        points_df = profiles_df.groupBy("profile", "size").agg(
            F.min("doc_id").alias("id"),
            F.sum("copies").alias("weight"),
            F.first("tokens").alias("tokens"),
        )
        matches_df = workspace.table(
            similarity_join_regions(
                _assign_initial_regions(points_df, config),
                config.percent,
                workspace,
                region_load,
            )
        )
        roots_df = connected_components(
            matches_df.select("id", "root"), workspace
        ).withColumnRenamed("node", "id")
        degrees_df = matches_df.groupBy("id").agg(F.sum("links").alias("links"))
        profile_clusters_df = (
            points_df.drop("size", "tokens")
            .join(roots_df, "id", "left")
            .join(degrees_df, "id", "left")
        )
        set_clusters_df = distinct_sets_df.select(
            "fingerprint", "copies", F.col("doc_id").alias("first_copy")
        ).join(
            lookup_join(
                profiles_df.select("fingerprint", "profile"),
                profile_clusters_df,
                "profile",
            ),
            "fingerprint",
            "left",
        )
        clusters_df = lookup_join(
            sketches_df.drop("sample"), set_clusters_df, "fingerprint"
        ).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("root", "id", "first_copy", "doc_id").alias("component_id"),
            (
                F.coalesce("weight", "copies", F.lit(1)) - 1 + F.zeroifnull("links")
            ).alias("n_links"),
        )
        return workspace.result(clusters_df)


def drop_near_duplicates(
    docs_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from ``cluster_near_duplicates``, preserving all columns."""
    representatives_df = cluster_near_duplicates(docs_df, config).where(
        "doc_id = component_id"
    )
    return docs_df.join(
        representatives_df,
        docs_df["doc_id"] == representatives_df["doc_id"],
        "left_semi",
    ).dropDuplicates(["doc_id"])


def _shingle_texts(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    result_schema = (
        "size long, fingerprint struct<low: long, high: long>, tokens array<long>"
    )
    shingled_df = texts.withColumn(
        "set",
        make_arrow_udf(partial(_build_shingle_sets, config.width), result_schema)(
            "text"
        ),
    )
    return shingled_df.select("*", "set.*").drop("text", "set")


def _build_shingle_sets(width: int, texts: pa.Array) -> pa.Array:
    word_hashes, bounds = hash_whitespace_words(texts)
    lengths = np.diff(bounds)
    # Zero-pad texts that are shorter than one shingle.
    padded_bounds = lengths_to_bounds(np.maximum(lengths, width))
    padded_words = np.zeros(padded_bounds[-1] + width, np.uint64)
    padded_words[ranges(padded_bounds[:-1], lengths)] = word_hashes
    shingle_hashes = np.zeros(padded_bounds[-1], np.uint64)
    for offset in range(width):
        shingle_hashes *= GOLDEN_RATIO_64
        shingle_hashes += padded_words[offset : offset + padded_bounds[-1]]
    signed_hashes = shingle_hashes.view(np.int64)
    shingle_sets = [
        sorted_distinct(signed_hashes[start : end - width + 1 if length else start])
        for (start, end), length in zip(
            pairwise(padded_bounds.tolist()), lengths.tolist()
        )
    ]
    tokens, bounds = np.concatenate(shingle_sets), lengths_to_bounds(
        np.array([len(shingles) for shingles in shingle_sets])
    )

    def sum_per_set(values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_bounds(values.view(np.int64))[bounds])

    mixed_hashes = mix64(tokens.view(np.uint64))
    fingerprint = struct_column(
        low=sum_per_set(mixed_hashes), high=sum_per_set(mix64(mixed_hashes))
    )
    return struct_column(
        size=np.diff(bounds),
        fingerprint=fingerprint,
        tokens=list_column(tokens, bounds),
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    sample = F.slice("tokens", 1, config.sample_size(F.col("size")).cast("int"))
    sketch = F.struct("size", "fingerprint", sample.alias("sample"))
    sketches_df = _shingle_texts(texts, config).select("doc_id", sketch.alias("sketch"))
    return (
        sketches_df.groupBy("doc_id")
        .agg(F.max("sketch").alias("sketch"))
        .select("doc_id", "sketch.*")
    )


def _filter_candidate_sets(sets_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Apply a prefix filter to keep only the distinct sets that could match another set.

    The smallest hashes shared by two matching sets appear in both samples. A set cannot match if its sample shares
    fewer than that guaranteed number of hashes with all other samples combined. This prunes most of a corpus.
    """
    grouped_by_token = sets_df.select(
        "doc_id", F.explode("sample").alias("token")
    ).groupBy("token")
    singleton_tokens_df = grouped_by_token.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("holders")
    ).where("holders = 1")
    singleton_counts_df = sets_df.join(
        singleton_tokens_df.groupBy("doc_id").agg(F.count("*").alias("lone")),
        "doc_id",
        "left",
    )
    shared_count = config.sample_size(F.col("size")) - F.zeroifnull("lone")
    return singleton_counts_df.where(
        shared_count >= config.witnesses(config.least_overlap(F.col("size")))
    )


def _build_full_sets(
    texts: DataFrame, candidate_keys_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    # Use a shuffle hash join to avoid sorting the texts. The candidate keys grow with the corpus, but are small
    # relative to the texts in each partition.
    lookup_df = candidate_keys_df.withColumnRenamed("fingerprint", "wanted").hint(
        "shuffle_hash"
    )
    shingled_df = _shingle_texts(texts.join(lookup_df, "doc_id"), config)
    return (
        shingled_df.where("fingerprint = wanted")
        .drop("wanted")
        .dropDuplicates(["doc_id"])
    )


def _build_shared_token_profiles(
    candidates_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Reduce each set to the tokens it shares with another set, ordered by ascending frequency.

    Sets with the same size and shared tokens are equidistant from every other set. If they also match each other,
    they get the same ``profile`` and are joined as one point, however many documents come from the same template.
    """
    postings_df = candidates_df.select("doc_id", F.explode("tokens").alias("token"))
    shared_tokens_df = lookup_join(
        postings_df,
        postings_df.groupBy("token").count().where("count > 1"),
        "token",
        "inner",
    )
    tokens_by_frequency = F.sort_array(F.collect_list(F.struct("count", "token")))[
        "token"
    ]
    reduced_df = candidates_df.drop("tokens").join(
        shared_tokens_df.groupBy("doc_id").agg(tokens_by_frequency.alias("tokens")),
        "doc_id",
    )
    shared_count = F.size("tokens").cast("long")
    size = F.col("size")
    discriminator = F.when(
        100 * shared_count < config.percent * (2 * size - shared_count), F.col("doc_id")
    )
    profile = F.struct(
        F.xxhash64("tokens", size), F.xxhash64(size, "tokens"), discriminator
    )
    return reduced_df.where(shared_count >= config.least_overlap(size)).withColumn(
        "profile", profile
    )


def _assign_initial_regions(
    points_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign each point to the pivot region of every token in its prefix (its rarest tokens).

    The rarest token shared by two matching sets is in both prefixes, so both are assigned to that token's pivot: the
    point with the longest prefix containing it. ``marks`` lists a point's earlier regions, so that each pair is
    processed only in the first region it shares.
    """
    prefix_length = (F.size("tokens") - config.least_overlap(F.col("size")) + 1).cast(
        "int"
    )
    prefix_tokens_df = points_df.select(
        "id",
        prefix_length.alias("reach"),
        F.explode(F.slice("tokens", 1, prefix_length)).alias("token"),
    )
    pivots_df = prefix_tokens_df.groupBy("token").agg(
        F.max(F.struct("reach", "id"))["id"].alias("pivot"), F.count("*").alias("n")
    )
    pivots_by_point = lookup_join(
        prefix_tokens_df, pivots_df.where("n > 1"), "token", "inner"
    ).groupBy("id")
    assignments_df = points_df.join(
        pivots_by_point.agg(F.sort_array(F.collect_set("pivot")).alias("pivots")), "id"
    )
    assignments_df = assignments_df.select(
        "*", F.posexplode("pivots").alias("earlier", "region")
    )
    return assignments_df.select(
        "region",
        "id",
        "weight",
        "size",
        "tokens",
        F.slice("pivots", 1, "earlier").alias("marks"),
    )

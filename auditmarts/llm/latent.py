"""Latent semantic analysis of TF-IDF passages using a distributed randomised SVD.

A text is a sequence of term ids, with 0 for out-of-vocabulary words. It is split into blocks of ``BLOCK_WORDS``,
and each pair of adjacent blocks forms a passage. The passage-term matrix is never materialised: each task
multiplies its own rows, and only the vocabulary-sized products are merged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from auditmarts.llm.arrays import lengths_to_bounds, flatten_bytes, ranges, run_bounds
from auditmarts.llm.runtime import Batches, merge_arrays

BLOCK_WORDS = 16
TERM_DTYPE = np.dtype("<i4")

_CHUNK_BLOCKS = 2048
_STOP_WORD_SHARE, _STOP_WORD_PASSAGES = 0.03, 20
_MAX_IGNORED_SHARE = 0.8
_OVERSAMPLING = 16
_TASKS_PER_CORE = 2


@dataclass(frozen=True)
class Passages:
    """Texts split into blocks, each text padded by empty blocks. Passage ``i`` spans blocks ``i`` and ``i + 1``."""

    blocks: np.ndarray
    first_blocks: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, bounds: np.ndarray) -> "Passages":
        lengths = np.diff(bounds)
        first_blocks = 1 + lengths_to_bounds(-(-lengths // BLOCK_WORDS) + 1)
        blocks = np.zeros((first_blocks[-1], BLOCK_WORDS), TERM_DTYPE)
        blocks.ravel()[ranges(first_blocks[:-1] * BLOCK_WORDS, lengths)] = terms
        return cls(blocks, first_blocks[:-1], lengths)

    @classmethod
    def of_column(cls, column: pa.Array) -> "Passages":
        content, bounds = flatten_bytes(column)
        return cls.of(content.view(TERM_DTYPE), bounds // TERM_DTYPE.itemsize)

    def locate(self, passage_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's text index and its starting word offset in that text, which may be negative."""
        text_indices = np.searchsorted(self.first_blocks, passage_ids + 1, "right") - 1
        return (
            text_indices,
            (passage_ids - self.first_blocks[text_indices]) * BLOCK_WORDS,
        )

    def terms(self, text_index: int) -> np.ndarray:
        return self.blocks[self.first_blocks[text_index] :].ravel()[
            : self.lengths[text_index]
        ]

    def words(self, passage_ids: np.ndarray) -> np.ndarray:
        return np.hstack([self.blocks[passage_ids], self.blocks[passage_ids + 1]])

    def chunks(self, matrix: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the first passage index and the blocks of each chunk, sized to fit the CPU cache.

        Terms whose row of ``matrix`` is zero are masked to 0, as they contribute nothing to a product.
        """
        masked_ids = np.arange(len(matrix), dtype=TERM_DTYPE) * matrix.any(axis=1)
        for start in range(0, len(self.blocks) - 1, _CHUNK_BLOCKS):
            yield start, masked_ids.take(self.blocks[start : start + _CHUNK_BLOCKS + 1])

    def frequencies(self, terms: int) -> np.ndarray:
        """Count the passages containing each term; index 0 holds the total passage count."""
        rows = np.sort(np.hstack([self.blocks[:-1], self.blocks[1:]]), axis=1)
        counts = np.bincount(
            rows[np.diff(rows, prepend=TERM_DTYPE.type(0)) > 0], minlength=terms
        )
        counts[0] = len(rows)
        return counts

    def gram_times(self, matrix: np.ndarray) -> np.ndarray:
        """Compute ``A.T @ A @ matrix`` for the passage-term counts ``A``; row 0 holds the passage count instead."""
        product = np.zeros_like(matrix)
        product[0] = len(self.blocks) - 1
        for _, blocks in self.chunks(matrix):
            vectors = np.pad(project(blocks, matrix), [(1, 1), (0, 0)])
            positions = np.flatnonzero(blocks > 0)
            positions = positions[np.argsort(blocks.ravel()[positions])]
            _scatter_add_rows(
                product,
                blocks.ravel()[positions],
                vectors[:-1] + vectors[1:],
                positions // BLOCK_WORDS,
            )
        return product


def project(blocks: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Project each passage in ``blocks`` by summing the rows of ``matrix`` for its terms."""
    sums = np.zeros((len(blocks), matrix.shape[1]), matrix.dtype)
    positions = np.flatnonzero(blocks > 0)
    _scatter_add_rows(sums, positions // BLOCK_WORDS, matrix, blocks.ravel()[positions])
    return sums[:-1] + sums[1:]


def _scatter_add_rows(
    target: np.ndarray,
    target_rows: np.ndarray,
    source: np.ndarray,
    source_rows: np.ndarray,
) -> None:
    """Add each ``source[source_rows[i]]`` to ``target[target_rows[i]]``. ``target_rows`` must be sorted.

    Step ``j`` adds the ``j``-th source row of every target that has one, which is much faster than ``np.add.reduceat``.
    """
    bounds = run_bounds(target_rows)
    order = np.argsort(-np.diff(bounds))
    starts = bounds[order]
    counts = np.diff(bounds)[order]
    sums = source.take(source_rows[starts], axis=0)
    for step, num_active in enumerate(
        np.searchsorted(-counts, -np.arange(1, counts.max(initial=0))).tolist(), 1
    ):
        sums[:num_active] += source.take(
            source_rows[starts[:num_active] + step], axis=0
        )
    target[target_rows[starts]] += sums


def fit_idf(corpus: DataFrame, queries: Passages, terms: int) -> np.ndarray:
    """Compute each term's IDF over all passages of ``corpus`` and ``queries``, with 0 for stop words.

    A stop word must be frequent in both sets, so a query that the corpus quotes very often keeps its terms.
    A query made up almost entirely of stop words also keeps its terms.
    """
    counts = queries.frequencies(terms), merge_arrays(
        _limit_partitions(corpus),
        partial(_sum_frequencies, terms),
        np.zeros(terms, int),
    )
    is_common = np.logical_and(
        *(
            freqs > max(_STOP_WORD_SHARE * freqs[0], _STOP_WORD_PASSAGES)
            for freqs in counts
        )
    )
    is_stop_word = is_common.copy()
    for query_terms in map(queries.terms, range(len(queries.lengths))):
        if is_common[query_terms].sum() > _MAX_IGNORED_SHARE * len(query_terms):
            is_stop_word[query_terms] = False
    is_stop_word[0], frequencies = True, sum(counts)
    return np.where(
        is_stop_word, 0, np.log((frequencies[0] + 1) / np.maximum(frequencies, 1))
    )


def fit_projection(
    corpus: DataFrame, queries: Passages, idf: np.ndarray, rank: int
) -> np.ndarray:
    """Fit the projection from term counts to the latent space: IDF times the leading right singular vectors.

    The decomposed matrix has a TF-IDF row for every passage in the ``terms`` column of ``corpus`` and in ``queries``.
    Both sets get equal total weight; otherwise the few queries would barely influence the space used to search for them.
    Two passes over the corpus multiply a random sketch by the Gram matrix, and the SVD is taken within its range.
    """
    sc, terms_df, vocab_size, idf = (
        corpus.sparkSession.sparkContext,
        _limit_partitions(corpus),
        len(idf),
        idf[:, None],
    )

    def multiply_by_gram(basis: np.ndarray) -> np.ndarray:
        weighted = sc.broadcast((idf * basis).astype(np.float32, order="C"))
        corpus_prod = merge_arrays(
            terms_df,
            partial(_multiply_by_gram_matrix, weighted),
            np.zeros(basis.shape, np.float32),
        )
        return idf * sum(
            prod / max(prod[0, 0], 1)
            for prod in (corpus_prod, queries.gram_times(weighted.value))
        )

    sketch = np.random.default_rng(0).standard_normal(
        (vocab_size, min(rank + _OVERSAMPLING, vocab_size))
    )
    basis = np.linalg.qr(multiply_by_gram(sketch)).Q
    singular_vectors = np.linalg.svd(multiply_by_gram(basis), full_matrices=False).U
    return (idf * singular_vectors[:, :rank]).astype(np.float32, order="C")


def _limit_partitions(corpus: DataFrame) -> DataFrame:
    """Coalesce ``terms`` to a few partitions per core, since each task produces a vocabulary-sized result."""
    return corpus.select("terms").coalesce(
        _TASKS_PER_CORE * corpus.sparkSession.sparkContext.defaultParallelism
    )


def _sum_frequencies(terms: int, batches: Batches) -> np.ndarray:
    return sum(
        (Passages.of_column(batch["terms"]).frequencies(terms) for batch in batches),
        np.zeros(terms, np.int64),
    )


def _multiply_by_gram_matrix(matrix: Broadcast, batches: Batches) -> np.ndarray:
    products = (
        Passages.of_column(batch["terms"]).gram_times(matrix.value) for batch in batches
    )
    return sum(products, np.zeros(matrix.value.shape))

"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Every document passage is compared with the benchmark passages by cosine similarity in a latent space. The projection
is lossy, so an exact inverted index of the items' words supplies the candidates it misses. The text around each
candidate is then verified against the full item, using the longest common subsequence (which tolerates word
insertions, deletions and substitutions) and a check for the item's answer.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from auditmarts.llm.arrays import binary_column, sorted_distinct
from auditmarts.llm.clues import Clues
from auditmarts.llm.latent import (
    BLOCK_WORDS,
    TERM_DTYPE,
    Passages,
    fit_idf,
    fit_projection,
    project,
)
from auditmarts.llm.runtime import Batches, Workspace
from auditmarts.llm.words import hash_normalised_words
from auditmarts.operators.joins import union_all
from auditmarts.sources.inputs import literal_rows

_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "overlap": pa.float64(),
        "longest_run": pa.int64(),
        "answer_found": pa.bool_(),
    }
)
_QUERY_BLOCK_SIZE = 2048
_ANSWER_PREFILTER_WORDS = 5


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for deciding whether a document contains a benchmark item.

    A passage is a candidate if its cosine similarity to an item passage is at least ``min_cosine`` in a latent space
    of ``rank`` dimensions, and it covers at least ``min_strength`` of that passage's weight, both in the latent space
    and by exact term overlap. A candidate is confirmed if it contains the fraction ``min_overlap`` of the item's words
    in order, or ``min_overlap_with_answer`` together with the answer, or ``min_run`` consecutive words. If an item has
    no answer, its last ``closing_words`` words are used instead. Items shorter than ``min_words`` are ignored because
    they can match by chance.

    A passage with enough of an item's words nearby to be confirmed is a candidate regardless of cosine similarity
    and strength, so benchmark size does not affect which leaks are found.
    """

    rank: int = 128
    min_cosine: float = 0.4
    min_strength: float = 0.3
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    min_run: int = 13
    closing_words: int = 5
    min_words: int = 6


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
    part_bytes: int = 2 << 20,
) -> DataFrame:
    """Return one row per document-item match, with ``cosine``, ``overlap``, ``longest_run`` and ``answer_found``.

    ``benchmark_df`` has ``item_id``, ``text`` and optionally ``answer``. Matching ignores case and punctuation. Null
    and empty texts never match, rows with a null id are dropped, duplicate rows count once, and other columns are
    ignored. The benchmark is broadcast to the executors sequentially, in parts of about ``part_bytes``.
    """
    text_col = F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    answer_col = (
        F.make_valid_utf8(F.col("answer").cast("string"))
        if "answer" in benchmark_df.columns
        else F.lit("")
    )
    items_df = benchmark_df.select(
        F.col("item_id").cast("long"), text_col, answer_col.alias("answer")
    )
    items_df = items_df.dropna(subset=["item_id", "text"]).distinct()
    texts_df = docs_df.select(F.col("doc_id").cast("long"), text_col).dropna()
    (total_bytes,) = items_df.agg(
        F.zeroifnull(F.sum(F.octet_length(F.concat_ws("", "text", "answer"))))
    ).first()
    num_parts = math.ceil(total_bytes / part_bytes)
    leak_dfs = [literal_rows(docs_df.sparkSession, [], from_arrow_schema(_LEAK_SCHEMA))]
    for part_idx in range(num_parts):
        benchmark_part = items_df.where(
            F.pmod(F.xxhash64(*items_df.columns), F.lit(num_parts)) == part_idx
        ).toArrow()
        leak_dfs.append(
            _search_benchmark_part(
                texts_df,
                benchmark_part.sort_by(
                    [(name, "ascending") for name in items_df.columns]
                ),
                criteria,
            )
        )
    best_match = F.max(
        F.struct("overlap", "longest_run", "answer_found", "cosine")
    ).alias("best")
    return (
        union_all(leak_dfs)
        .groupBy("doc_id", "item_id")
        .agg(best_match)
        .select("doc_id", "item_id", "best.*")
    )


def flag_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Return ``doc_id`` and a ``contaminated`` flag, based on ``find_leaks``, for each row of ``docs_df``.

    ``item_id`` and ``overlap`` describe the item with the highest overlap; ties are broken by the smallest id.
    """
    best_match = F.min_by(
        F.struct("item_id", "overlap"), F.struct(-F.col("overlap"), "item_id")
    ).alias("best")
    leaks_df = (
        find_leaks(docs_df, benchmark_df, criteria).groupBy("doc_id").agg(best_match)
    )
    flagged_df = docs_df.select(F.col("doc_id").cast("long")).join(
        leaks_df, "doc_id", "left"
    )
    return flagged_df.select(
        "doc_id", F.col("best").isNotNull().alias("contaminated"), "best.*"
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Drop all rows whose ``doc_id`` is reported by ``find_leaks``, leaving the other rows unchanged."""
    leaks_df = find_leaks(docs_df, benchmark_df, criteria).select("doc_id")
    return docs_df.join(leaks_df, docs_df["doc_id"] == leaks_df["doc_id"], "left_anti")


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Search index for one part of the benchmark.

    Each query passage has a latent unit vector (``directions``) and norm (``lengths``), its ``terms`` and their
    normalised weights (``shares``), and a source item index (``sources``). ``reaches`` holds, for each item, the
    number of context words to include on either side of a candidate passage during verification.
    """

    criteria: ContaminationCriteria
    projection: np.ndarray
    directions: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    shares: np.ndarray
    sources: np.ndarray
    item_ids: list[int]
    items: Passages
    answers: Passages
    reaches: np.ndarray
    clues: list[Clues]


def _search_benchmark_part(
    texts_df: DataFrame, benchmark_part: pa.Table, criteria: ContaminationCriteria
) -> DataFrame:
    """Index one part of the benchmark and search the corpus for its items.

    The vocabulary is limited to benchmark words, since no other word can increase a passage's similarity.
    """
    columns = [benchmark_part[name].combine_chunks() for name in ("text", "answer")]
    vocabulary = pa.array(
        sorted_distinct(
            np.concatenate([hash_normalised_words(column)[0] for column in columns])
        )
    )
    items, answers = (
        Passages.of(*_encode_terms(column, vocabulary)) for column in columns
    )
    with Workspace(texts_df.sparkSession, "decontamination") as workspace:
        if not len(vocabulary):
            return literal_rows(workspace.spark, [], from_arrow_schema(_LEAK_SCHEMA))
        broadcast = workspace.spark.sparkContext.broadcast
        corpus_df = workspace.table(
            texts_df.mapInArrow(
                partial(_encode_batches, broadcast(vocabulary)),
                "doc_id long, terms binary",
            )
        )
        idf = fit_idf(corpus_df, items, len(vocabulary) + 1)
        projection = fit_projection(corpus_df, items, idf, criteria.rank)
        vectors = np.vstack(
            [project(blocks, projection) for _, blocks in items.chunks(projection)]
        )
        norms, (item_indices, starts) = np.linalg.norm(vectors, axis=1), items.locate(
            np.arange(len(vectors))
        )
        # Skip the half-empty passages at either end of an item; the adjacent passages already cover them.
        is_required = (starts == 0) | (starts > 0) & (
            starts + BLOCK_WORDS < items.lengths[item_indices]
        )
        query_indices = np.flatnonzero(
            is_required
            & (items.lengths[item_indices] >= criteria.min_words)
            & (norms > 0)
        )
        terms = items.words(query_indices)
        term_weights = idf[terms] ** 2 / (idf[terms] ** 2).sum(axis=1, keepdims=True)
        query_fields = (
            vectors[query_indices] / norms[query_indices, None],
            norms[query_indices],
            terms,
            term_weights,
            item_indices[query_indices],
        )
        context_sizes = items.lengths + answers.lengths
        prefilters = _build_prefilters(items, answers, idf, criteria)
        index = _BenchmarkIndex(
            criteria,
            projection,
            *query_fields,
            benchmark_part["item_id"].to_pylist(),
            items,
            answers,
            context_sizes,
            prefilters,
        )
        return workspace.result(
            corpus_df.mapInArrow(
                partial(_search_batches, broadcast(index)),
                from_arrow_schema(_LEAK_SCHEMA),
            )
        )


def _build_prefilters(
    items: Passages, answers: Passages, idf: np.ndarray, criteria: ContaminationCriteria
) -> list[Clues]:
    """Build prefilters on item n-grams, answer prefixes and rare words; every true match passes at least one.

    Short answers are too common to be selective, so their items use rare words at the lower overlap threshold instead.
    """
    queries = []
    for item_idx, length in enumerate(items.lengths.tolist()):
        words = items.terms(item_idx)
        answer = _get_answer_terms(items, answers, item_idx, criteria)
        min_overlap = criteria.min_overlap
        if length < criteria.min_words:
            words, answer = words[:0], answer[:0]
        if len(answer) < _ANSWER_PREFILTER_WORDS:
            answer = answer[:0]
            min_overlap = min(min_overlap, criteria.min_overlap_with_answer)
        queries.append(
            (
                words,
                answer[:_ANSWER_PREFILTER_WORDS],
                *_select_rarest_words(words, idf, min_overlap),
            )
        )
    item_terms, answer_prefixes, rarest_words, min_matches = zip(*queries)
    return [
        Clues.of(item_terms, criteria.min_run),
        Clues.of(answer_prefixes, _ANSWER_PREFILTER_WORDS),
        Clues.of(rarest_words, 1, min_matches),
    ]


def _select_rarest_words(
    words: np.ndarray, idf: np.ndarray, min_overlap: float
) -> tuple[np.ndarray, int]:
    """Return the highest-IDF words and how many of them a text must contain to reach ``min_overlap``.

    Omitted common words are assumed to be present, which saves work without introducing false negatives.
    """
    min_matches = 1 + sum(
        count / len(words) < min_overlap for count in range(1, len(words))
    )
    num_omitted = 2 * min_matches // 3
    return (
        words[np.argsort(idf[words], kind="stable")[num_omitted:]],
        min_matches - num_omitted,
    )


def _get_answer_terms(
    items: Passages, answers: Passages, item_idx: int, criteria: ContaminationCriteria
) -> np.ndarray:
    return (
        answers.terms(item_idx)
        if answers.lengths[item_idx]
        else items.terms(item_idx)[-criteria.closing_words :]
    )


def _encode_terms(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    word_hashes, bounds = hash_normalised_words(texts)
    return (pc.index_in(word_hashes, vocabulary).fill_null(-1).to_numpy() + 1).astype(
        TERM_DTYPE
    ), bounds


def _encode_batches(vocabulary: Broadcast, batches: Batches) -> Batches:
    for batch in batches:
        terms, bounds = _encode_terms(batch["text"], vocabulary.value)
        packed_terms = binary_column(terms.view(np.uint8), bounds * TERM_DTYPE.itemsize)
        yield pa.record_batch({"doc_id": batch["doc_id"], "terms": packed_terms})


def _search_batches(shared: Broadcast, batches: Batches) -> Batches:
    index = shared.value
    for batch in batches:
        passages = Passages.of_column(batch["terms"])
        doc_ids = batch["doc_id"].to_pylist()
        leaks = {}
        for row_idx, start, item_idx, cosine in chain(
            _find_latent_candidates(passages, index),
            _find_exact_candidates(passages, index),
        ):
            if leaks.get((row_idx, item_idx), {}).get("overlap") != 1:
                context_size = index.reaches[item_idx]
                context_terms = passages.terms(row_idx)[
                    max(start - context_size, 0) : start
                    + 2 * BLOCK_WORDS
                    + context_size
                ]
                metrics = _verify_candidate(context_terms.tolist(), item_idx, index)
                if metrics and metrics["overlap"] > leaks.get(
                    (row_idx, item_idx), {}
                ).get("overlap", 0):
                    if cosine is None:
                        cosine = _max_cosine_similarity(
                            passages.terms(row_idx)[
                                max(start, 0) : start + 2 * BLOCK_WORDS
                            ],
                            item_idx,
                            index,
                        )
                    leaks[row_idx, item_idx] = {
                        "doc_id": doc_ids[row_idx],
                        "item_id": index.item_ids[item_idx],
                        "cosine": cosine,
                    }
                    leaks[row_idx, item_idx] |= metrics
        yield pa.RecordBatch.from_pylist(list(leaks.values()), _LEAK_SCHEMA)


def _find_latent_candidates(
    passages: Passages, index: _BenchmarkIndex
) -> Iterator[tuple[int, int, int, float]]:
    """Yield (row index, word offset, item index, cosine) for each passage close to an item passage in latent space."""
    criteria = index.criteria
    min_scores = criteria.min_strength * index.lengths
    for chunk_start, blocks in passages.chunks(index.projection):
        vectors = project(blocks, index.projection)
        norms = np.linalg.norm(vectors, axis=1)
        eligible = np.flatnonzero(norms >= min_scores.min(initial=np.inf))
        for offset in range(0, len(min_scores), _QUERY_BLOCK_SIZE):
            query_block = slice(offset, offset + _QUERY_BLOCK_SIZE)
            scores = vectors[eligible] @ index.directions[query_block].T
            rows, query_indices = np.unravel_index(
                np.flatnonzero(scores >= min_scores[query_block]), scores.shape
            )
            cosines = scores[rows, query_indices] / norms[eligible[rows]]
            matches = np.flatnonzero(cosines >= criteria.min_cosine)
            words = passages.words(chunk_start + eligible[rows[matches]])
            matches = matches[
                _weighted_overlap(words, query_indices[matches] + offset, index)
                >= criteria.min_strength
            ]
            candidates = (
                *passages.locate(chunk_start + eligible[rows[matches]]),
                index.sources[query_block][query_indices[matches]],
                cosines[matches],
            )
            yield from zip(*(column.tolist() for column in candidates))


def _find_exact_candidates(
    passages: Passages, index: _BenchmarkIndex
) -> Iterator[tuple[int, int, int, None]]:
    """Yield (row index, word offset, item index, None) per prefilter match; cosine is computed after verification."""
    for prefilter in index.clues:
        for passage_indices, item_indices in prefilter.search(passages, index.reaches):
            for row_idx, start, item_idx in zip(
                *(
                    column.tolist()
                    for column in (*passages.locate(passage_indices), item_indices)
                )
            ):
                yield row_idx, start, item_idx, None


def _max_cosine_similarity(
    terms: np.ndarray, item_idx: int, index: _BenchmarkIndex
) -> float:
    """Return a passage's cosine similarity to the item's closest passage, or 0 if either has a zero latent vector."""
    vector = index.projection[terms].sum(axis=0)
    start, end = np.searchsorted(index.sources, [item_idx, item_idx + 1])
    return float(
        max(index.directions[start:end] @ vector, default=0)
        / (np.linalg.norm(vector) or 1)
    )


def _weighted_overlap(
    words: np.ndarray, query_indices: np.ndarray, index: _BenchmarkIndex
) -> np.ndarray:
    """Return the exact fraction of each query passage's term weight present in the corresponding row of ``words``.

    The latent space only approximates this value.
    """
    query_terms = index.terms[query_indices]
    is_present = np.zeros(query_terms.shape, bool)
    for column in words.T:
        is_present |= query_terms == column[:, None]
    return (index.shares[query_indices] * is_present).sum(axis=1)


def _verify_candidate(
    context_terms: list[int], item_idx: int, index: _BenchmarkIndex
) -> dict | None:
    criteria = index.criteria
    item_terms = index.items.terms(item_idx).tolist()
    lcs_length = longest_common_subsequence(item_terms, context_terms)
    overlap = lcs_length / len(item_terms)
    if (
        overlap < min(criteria.min_overlap, criteria.min_overlap_with_answer)
        and lcs_length < criteria.min_run
    ):
        return None
    answer = _get_answer_terms(index.items, index.answers, item_idx, criteria).tolist()
    longest_run = longest_common_run(item_terms, context_terms)
    answer_found = longest_common_run(answer, context_terms) == len(answer)
    if (
        overlap
        >= (criteria.min_overlap_with_answer if answer_found else criteria.min_overlap)
        or longest_run >= criteria.min_run
    ):
        return {
            "overlap": overlap,
            "longest_run": longest_run,
            "answer_found": answer_found,
        }
    return None


def longest_common_subsequence(pattern: list[int], text: list[int]) -> int:
    """Return the longest common subsequence length, using the bit-parallel algorithm of Crochemore et al. (2001)."""
    position_masks: dict[int, int] = defaultdict(int)
    for position, word in enumerate(pattern):
        position_masks[word] |= 1 << position
    state = full_mask = (1 << len(pattern)) - 1
    for word in text:
        if matches := state & position_masks.get(word, 0):
            state = ((state + matches) | (state - matches)) & full_mask
    return len(pattern) - state.bit_count()


def longest_common_run(pattern: list[int], text: list[int]) -> int:
    """Return the length of the longest contiguous word sequence shared by ``pattern`` and ``text``."""
    positions_by_word = defaultdict(list)
    for position, word in enumerate(pattern):
        positions_by_word[word].append(position)
    max_length, run_lengths = 0, {}
    for word in text:
        run_lengths = {
            position: run_lengths.get(position - 1, 0) + 1
            for position in positions_by_word.get(word, ())
        }
        max_length = max([max_length, *run_lengths.values()])
    return max_length

"""Inverted n-gram index for finding every passage with enough of a benchmark item's n-grams in or near it."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from auditmarts.llm.arrays import lengths_to_bounds, mix64, ranges, run_bounds
from auditmarts.llm.latent import BLOCK_WORDS, Passages

_CHUNK_HITS = 1 << 17


@dataclass(frozen=True)
class Clues:
    """Index of ``width``-word n-grams, where ``needed`` is the minimum match count for each item.

    There is one entry per distinct (item, n-gram) pair, sorted by item. For each entry, ``items`` holds the item
    index, ``phrases`` the n-gram's index into ``hashes``, and ``repeats`` the n-gram's frequency in the item.
    """

    width: int
    needed: np.ndarray
    hashes: np.ndarray
    items: np.ndarray
    phrases: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(
        cls,
        item_terms: Sequence[np.ndarray],
        width: int,
        min_matches: Sequence[int] | int = 1,
    ) -> "Clues":
        """Index all n-grams in ``item_terms``, which holds one array of query terms per item."""
        item_hashes = [_hash_ngrams(terms, width)[1] for terms in item_terms]
        hashes, ngram_ids = np.unique(np.concatenate(item_hashes), return_inverse=True)
        items = np.repeat(np.arange(len(item_terms)), list(map(len, item_hashes)))
        entries, frequencies = np.unique(items << 32 | ngram_ids, return_counts=True)
        return cls(
            width,
            np.full(len(item_terms), min_matches),
            hashes,
            entries >> 32,
            entries & 0xFFFFFFFF,
            frequencies,
        )

    def search(
        self, passages: Passages, context_sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of passage and item indices for pairs that meet the item's minimum match count.

        Matches count if they are in the passage or within ``context_sizes[item]`` words on either side.
        """
        positions, hashes = _hash_ngrams(passages.blocks.ravel(), self.width)
        ngram_ids = pc.index_in(hashes, pa.array(self.hashes)).fill_null(-1).to_numpy()
        positions = positions[ngram_ids >= 0]
        ngram_ids = ngram_ids[ngram_ids >= 0]
        positions = np.sort(ngram_ids.astype(np.int64) << 32 | positions) & 0xFFFFFFFF
        bounds = lengths_to_bounds(np.bincount(ngram_ids, minlength=len(self.hashes)))
        entries = np.flatnonzero(np.diff(bounds)[self.phrases])
        starts = bounds[self.phrases[entries]]
        counts = np.diff(bounds)[self.phrases[entries]]
        # Many items may share an n-gram, so process items in chunks whose hits fit in memory.
        item_bounds = run_bounds(self.items[entries])
        for start, end in pairwise(
            item_bounds[
                run_bounds(lengths_to_bounds(counts)[item_bounds[:-1]] // _CHUNK_HITS)
            ]
        ):
            chunk = slice(start, end)
            hits = (
                np.repeat(entries[chunk], counts[chunk]),
                positions[ranges(starts[chunk], counts[chunk])],
            )
            yield self._count_hits(*hits, passages, context_sizes)

    def _count_hits(
        self,
        entries: np.ndarray,
        positions: np.ndarray,
        passages: Passages,
        context_sizes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage and item indices of pairs that meet the minimum match count.

        Each hit covers a range of passages in its text; a sweep line over the range endpoints sums the hits.
        """
        items = self.items[entries]
        frequencies = self.repeats[entries]
        stride = len(passages.blocks)
        hit_context_sizes, (text_indices, _) = context_sizes[items], passages.locate(
            positions // BLOCK_WORDS
        )
        first_blocks = passages.first_blocks[text_indices]
        starts = (
            np.maximum(
                (positions + self.width - 1 - hit_context_sizes) // BLOCK_WORDS,
                first_blocks,
            )
            - 1
        )
        ends = (
            np.minimum(
                positions + hit_context_sizes,
                first_blocks * BLOCK_WORDS + passages.lengths[text_indices] - 1,
            )
            // BLOCK_WORDS
            + 1
        )
        # Trim overlapping ranges so an n-gram repeated in the text counts only once per passage.
        starts[1:] = np.maximum(starts[1:], ends[:-1] * (entries[1:] == entries[:-1]))
        events = np.concatenate([items * stride + starts, items * stride + ends])
        order = np.argsort(events, kind="stable")
        events = events[order]
        match_counts = np.cumsum(np.concatenate([frequencies, -frequencies])[order])
        matched_intervals = np.flatnonzero(
            match_counts[:-1] >= self.needed[events[:-1] // stride]
        )
        pair_keys = ranges(
            events[matched_intervals],
            events[matched_intervals + 1] - events[matched_intervals],
        )
        return pair_keys % stride, pair_keys // stride


def _hash_ngrams(terms: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and hashes of all ``width``-term n-grams with no out-of-vocabulary terms."""
    in_vocab_cumsum = lengths_to_bounds(terms > 0)
    positions = np.flatnonzero(
        in_vocab_cumsum[width:] - in_vocab_cumsum[:-width] == width
    )
    hashes = np.zeros(len(positions), np.uint64)
    for offset in range(width):
        hashes = mix64(hashes + terms[positions + offset].astype(np.uint64))
    return positions, hashes

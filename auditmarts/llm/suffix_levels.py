"""Tiered suffix array index, maintained by each shard of the substring search."""

from dataclasses import dataclass

import numpy as np

from auditmarts.llm.arrays import lengths_to_bounds, ranges, run_bounds, sliding_view

_SCAN_BLOCK_SIZE = 1 << 14


@dataclass(frozen=True)
class Level:
    """Concatenated text pieces and their suffix array.

    ``suffixes`` holds offsets into ``content``, sorted by their ``depth``-byte prefixes, which are unique.
    """

    depth: int
    content: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray
    suffixes: np.ndarray

    @property
    def size_class(self) -> int:
        return len(self.suffixes).bit_length()

    def prefixes(self, positions: np.ndarray) -> np.ndarray:
        return sliding_view(self.content, f"S{self.depth}")[positions]

    def scan(self, prefixes: np.ndarray) -> np.ndarray:
        """Count the suffixes smaller than each of the sorted ``prefixes``, in a single merge scan."""
        ranks = np.full(len(prefixes), len(self.suffixes))
        start = 0
        for offset in range(0, len(self.suffixes), _SCAN_BLOCK_SIZE):
            block = self.suffixes[offset : offset + _SCAN_BLOCK_SIZE]
            (end,) = np.searchsorted(prefixes, self.prefixes(block[-1:]), "right")
            if end > start:
                ranks[start:end] = offset + np.searchsorted(
                    self.prefixes(block), prefixes[start:end]
                )
                start = end
        return ranks

    def match(self, prefixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the sorted ``prefixes`` found in this level, and the document id of each match."""
        nearest = self.suffixes[np.minimum(self.scan(prefixes), len(self.suffixes) - 1)]
        is_match = self.prefixes(nearest) == prefixes
        return (
            is_match,
            self.owners[np.searchsorted(self.bounds, nearest[is_match], "right") - 1],
        )

    def merged_with(self, other: "Level") -> "Level":
        blocks = np.split(
            other.suffixes,
            range(_SCAN_BLOCK_SIZE, len(other.suffixes), _SCAN_BLOCK_SIZE),
        )
        ranks = np.concatenate([self.scan(other.prefixes(block)) for block in blocks])
        return Level(
            self.depth,
            np.concatenate([self.content, other.content]),
            np.concatenate([self.bounds, other.bounds[1:] + len(self.content)]),
            np.concatenate([self.owners, other.owners]),
            np.insert(self.suffixes, ranks, other.suffixes + len(self.content)),
        )


class TieredSuffixIndex:
    """Suffix arrays in decreasing power-of-two size classes, which keeps the number of levels logarithmic.

    Only the first occurrence of a substring is indexed, so duplicates use no extra memory.
    """

    def __init__(self, depth: int):
        self.depth = depth
        self.levels: list[Level] = []

    def add(
        self, content: np.ndarray, bounds: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Index a batch of pieces and return the start offsets of substrings seen in an earlier document.

        Pieces must be at least ``depth`` bytes long and sorted by ``doc_ids``, both within and across batches.
        """
        counts = np.diff(bounds) - self.depth + 1
        suffixes = ranges(bounds[:-1], counts)
        piece_ids = np.repeat(np.arange(len(doc_ids)), counts)
        prefixes = sliding_view(content, f"S{self.depth}")[suffixes]
        order = np.argsort(prefixes, kind="stable")
        suffixes = suffixes[order]
        piece_ids = piece_ids[order]
        prefixes = prefixes[order]
        runs = run_bounds(prefixes)
        first_doc_ids = doc_ids[piece_ids[runs[:-1]]]
        unseen = np.arange(len(runs) - 1)
        for level in self.levels:
            is_match, matched_doc_ids = level.match(prefixes[runs[unseen]])
            first_doc_ids[unseen[is_match]] = matched_doc_ids
            unseen = unseen[~is_match]
        if len(unseen):
            self._insert(
                self._level(
                    content,
                    bounds,
                    doc_ids,
                    suffixes[runs[unseen]],
                    piece_ids[runs[unseen]],
                )
            )
        return np.sort(
            suffixes[np.repeat(first_doc_ids, np.diff(runs)) < doc_ids[piece_ids]]
        )

    def _level(
        self,
        content: np.ndarray,
        bounds: np.ndarray,
        doc_ids: np.ndarray,
        suffixes: np.ndarray,
        piece_ids: np.ndarray,
    ) -> Level:
        """Build a level from the given suffixes, dropping the pieces that they do not reference."""
        lengths = np.diff(bounds)
        is_used = np.bincount(piece_ids, minlength=len(doc_ids)) > 0
        rebased_suffixes = (suffixes - np.cumsum(lengths * ~is_used)[piece_ids]).astype(
            np.uint32
        )
        return Level(
            self.depth,
            content[np.repeat(is_used, lengths)],
            lengths_to_bounds(lengths[is_used]),
            doc_ids[is_used],
            rebased_suffixes,
        )

    def _insert(self, level: Level) -> None:
        while self.levels and self.levels[-1].size_class <= level.size_class:
            level = self.levels.pop().merged_with(level)
        self.levels.append(level)

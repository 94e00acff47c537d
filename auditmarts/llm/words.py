"""Vectorized tokenization of text batches into 64-bit word hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from auditmarts.llm.arrays import flatten_bytes, hash_spans


def between(content: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes between ``low`` and ``high``, inclusive."""
    return content - np.uint8(ord(low)) <= ord(high) - ord(low)


def hash_whitespace_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase ASCII letters, split on ASCII whitespace, and return word hashes with per-text offsets."""
    content, offsets = flatten_bytes(pc.ascii_lower(texts))
    return _hash_words(
        content, offsets, (content != ord(" ")) & ~between(content, "\t", "\r"), offsets
    )


def hash_normalised_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes with per-text offsets, ignoring case and punctuation. Each CJK character is one word."""
    content, offsets = flatten_bytes(pc.utf8_lower(texts))
    word_mask = (
        between(content, "a", "z") | between(content, "0", "9") | (content >= 0x80)
    )
    # UTF-8 lead bytes: C2 for Latin-1 symbols, E2 for typographic punctuation and symbols,
    # and E3 to ED for kana, ideographs and Hangul.
    latin1_symbols = np.flatnonzero(content == 0xC2)
    three_byte_starts = np.flatnonzero(between(content, "\xe2", "\xed"))
    symbols = three_byte_starts[content[three_byte_starts] == 0xE2]
    word_mask[
        np.concatenate(
            [latin1_symbols, latin1_symbols + 1, symbols, symbols + 1, symbols + 2]
        )
    ] = False
    return _hash_words(
        content,
        offsets,
        word_mask,
        np.concatenate([offsets, three_byte_starts, three_byte_starts + 3]),
    )


def _hash_words(
    content: np.ndarray,
    offsets: np.ndarray,
    word_mask: np.ndarray,
    word_breaks: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    continues_word = np.zeros(len(content) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[word_breaks] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:])
    return hash_spans(content, starts, ends + 1 - starts), np.searchsorted(
        starts, offsets
    )

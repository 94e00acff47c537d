import base64
import hashlib
import os
import sys
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.pre_tokenizers import ByteLevel

from auditmarts.llm.bpe import (
    DEFAULT_RANKS,
    ByteBpe,
    SegmentCache,
    byte_alphabet,
    decode_tokens,
    encode_texts,
    load_vocabulary,
)
from auditmarts.llm.queries import token_digests
from auditmarts.sources.inputs import literal_rows
from tests.llm.corpora import documents, generate_text, read_table
from tests.support import sort_rows, rows_of

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_STRINGS = [" ", "  ", "\n", "\r\n", "\t", "\xa0", "\x85", "\x1c", "\u3000"]
EDGE_CASE_STRINGS += ["'s", "'", "a", "the", "é", "漢", "🙂", "7", "."]


@pytest.fixture(scope="module")
def other_library():
    lines = Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encoding_matches_reference_ids_and_offsets_and_round_trips(
    other_library, texts
):
    vocabulary = load_vocabulary()
    encoded = vocabulary.encode(pa.array(texts), offsets=True)
    for text, row in zip(texts, encoded.to_pylist(), strict=True):
        assert row["token_ids"] == other_library.encode_ordinary(text)
        assert (
            list(zip(row["token_starts"], row["token_ends"]))
            == vocabulary.tokenizer.encode(text).offsets
        )
    assert vocabulary.decode(encoded.field("token_ids")).to_pylist() == [
        text.encode() for text in texts
    ]


def test_splitting_at_word_boundaries_preserves_token_ids(other_library):
    whitespace = [
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    ] + ["\u180e", "\u200b", "\ufeff"]
    texts = [
        "".join(parts)
        for parts in product(
            [" ", "\n", "\xa0", "'", "s", "Z", "ж", "7", "[", "@"], repeat=5
        )
    ]
    texts += [
        f"ж {first}{second} {first} ж"
        for first, second in product(whitespace, repeat=2)
    ]
    encoded = load_vocabulary().encode(pa.array(texts), offsets=False)
    assert encoded.field("token_ids").to_pylist() == [
        other_library.encode_ordinary(text) for text in texts
    ]


@pytest.mark.parametrize("max_bytes", [0, 2000, 1 << 20])
def test_cache_preserves_token_ids_and_respects_size_limit(other_library, max_bytes):
    cache = SegmentCache(max_bytes)
    for texts in [
        [generate_text(seed % 4, 300, "cc"), generate_text(seed, 20)]
        for seed in range(9)
    ] + [[""], [], ["é" * 5000]]:
        encoded = load_vocabulary().encode(
            pa.array(texts, pa.string()), offsets=False, memo=cache
        )
        assert encoded.field("token_ids").to_pylist() == [
            other_library.encode_ordinary(text) for text in texts
        ]
        entries = zip(cache.segments.to_pylist(), cache.ids.to_pylist(), strict=True)
        assert (
            sum(len(segment.encode()) + 4 * len(ids) for segment, ids in entries)
            <= max_bytes
        )


def test_full_cache_retains_segments_from_latest_batch():
    cache_misses = []

    def fake_encode(segments: pa.Array) -> pa.Array:
        cache_misses.append("".join(segments.to_pylist()))
        return pa.array(
            [[ord(segment)] for segment in segments.to_pylist()], pa.list_(pa.int32())
        )

    two_entry_cache = SegmentCache(26)
    for batch in ("ab", "ca", "ac", "b"):
        assert two_entry_cache.recall(
            pa.array(list(batch)), fake_encode
        ).to_pylist() == [[ord(char)] for char in batch]
    assert cache_misses == ["ab", "c", "", "b"]


def test_alphabet_matches_byte_level_and_requires_all_bytes():
    assert sorted(byte_alphabet()) == sorted(ByteLevel.alphabet())
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe({b"a": 0})


def test_edge_case_rows_round_trip(spark, other_library):
    rows = [
        (1, None),
        (2, ""),
        *[(3, "<|endoftext|>")] * 2,
        (None, generate_text(0, 100_000)),
        (4, "a" * 20_000),
    ]
    vocabulary = load_vocabulary()
    docs = documents(spark, rows)
    result = decode_tokens(encode_texts(docs, vocabulary), vocabulary)
    assert result.columns[: len(docs.columns)] == docs.columns
    expected = [
        (doc_id, other_library.encode_ordinary(text or ""), text or "")
        for doc_id, text in rows
    ]
    assert rows_of(result, "doc_id", "token_ids", "decoded_text") == sort_rows(expected)
    assert decode_tokens(
        encode_texts(documents(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_decode_replaces_truncated_characters_and_unknown_ids(spark, other_library):
    ids = other_library.encode_ordinary("a𒀱")
    tokens_df = literal_rows(
        spark,
        enumerate([ids, ids[:-1], None, [None, -1, 10**6]]),
        "id long, token_ids array<int>",
    )
    decoded = rows_of(
        decode_tokens(tokens_df, load_vocabulary()),
        "id",
        "decoded_text",
        "decoded_bytes",
    )
    assert [text for _, text, _ in decoded] == ["a𒀱", "a\ufffd", "", "\ufffd" * 3]
    assert decoded[1][2] == other_library.decode_bytes(ids[:-1])


def test_token_digests_match_tiktoken(spark, small_dir, other_library):
    expected = []
    for row in read_table(small_dir, "documents"):
        ids = other_library.encode_ordinary(row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert rows_of(token_digests(spark, small_dir)) == sorted(expected)

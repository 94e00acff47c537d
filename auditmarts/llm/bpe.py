"""Byte-level BPE encoding and decoding of Arrow batches using the ``tokenizers`` library."""

import base64
import os
from collections.abc import Callable
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from auditmarts.llm.arrays import (
    binary_column,
    lengths_to_bounds,
    flatten_bytes,
    flatten_values,
    list_column,
    struct_column,
)
from auditmarts.llm.runtime import (
    make_arrow_udf,
    prepare_session,
    sanitise_text,
    with_struct_fields,
)
from auditmarts.llm.words import between

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

_SEGMENTS_PER_CALL = 256
_UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()


def byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode table: visible Latin-1 bytes map to themselves, the rest to U+0100 onwards."""
    remapped = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return [
        chr(0x100 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


class SegmentCache:
    """Cache of token ids by segment, limited to ``max_bytes``. Caching never changes the output.

    Segments from the latest batch have priority, followed by the oldest entries, which tend to be the most frequent.
    """

    def __init__(self, max_bytes: int = 16 << 20):
        self.max_bytes = max_bytes
        self.segments = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def recall(
        self, segments: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids for each of the distinct ``segments``, passing only cache misses to ``encode``."""
        batch_indices = pc.index_in(self.segments, segments).fill_null(-1).to_numpy()
        is_hit = batch_indices >= 0
        cache_indices = np.full(len(segments), -1)
        cache_indices[batch_indices[is_hit]] = np.flatnonzero(is_hit)
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self.segments) + np.arange(len(miss_indices))
        new_segments = segments.take(miss_indices)
        all_segments = pa.concat_arrays([self.segments, new_segments])
        ids = pa.concat_arrays([self.ids, encode(new_segments)])
        priority_order = np.concatenate([cache_indices, np.flatnonzero(~is_hit)])
        # Each entry stores its text, its token ids and two offsets.
        entry_sizes = pc.binary_length(all_segments).to_numpy() + 4 * (
            ids.value_lengths().to_numpy() + 2
        )
        keep_mask = np.zeros(len(all_segments), bool)
        keep_mask[
            priority_order[np.cumsum(entry_sizes[priority_order]) <= self.max_bytes]
        ] = True
        self.segments, self.ids = all_segments.filter(keep_mask), ids.filter(keep_mask)
        return ids.take(cache_indices)


class ByteBpe:
    """Byte-level BPE tokenizer. Texts are pre-tokenized with the library's built-in GPT-2 regex:

    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``
    """

    def __init__(self, ranks: dict[bytes, int]):
        """Build a merge rule for every token pair that concatenates to another token, ordered by that token's rank."""
        alphabet = byte_alphabet()
        sorted_tokens = sorted(ranks, key=ranks.get)
        vocabulary = {
            token.decode("latin-1").translate(alphabet): ranks[token]
            for token in sorted_tokens
        }
        if not vocabulary.keys() >= set(alphabet):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        candidate_pairs = (
            (token[:i], token[i:]) for token in vocabulary for i in range(1, len(token))
        )
        merges = [
            (left, right)
            for left, right in candidate_pairs
            if left in vocabulary and right in vocabulary
        ]
        self.tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=True
        )

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """Lookup table from token id to raw bytes, with a final entry for unknown ids."""
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(byte_alphabet())
        }
        bytes_by_id = {
            rank: token.translate(char_to_byte).encode("latin-1")
            for token, rank in self.tokenizer.get_vocab().items()
        }
        return pa.array(
            [
                bytes_by_id.get(rank, _UNKNOWN_TOKEN)
                for rank in range(max(bytes_by_id) + 2)
            ],
            pa.large_binary(),
        )

    @cached_property
    def _token_lengths(self) -> np.ndarray:
        return np.diff(flatten_bytes(self._token_bytes)[1])

    def encode(
        self,
        texts: pa.Array,
        offsets: bool,
        verify: bool = False,
        decode: bool = False,
        memo: SegmentCache | None = None,
    ) -> pa.Array:
        """Encode a batch of texts, tokenizing each distinct segment once and skipping those cached in ``memo``."""
        content, bounds = flatten_bytes(texts)
        split_points = _segment_bounds(content, bounds)
        segments = (
            binary_column(content, split_points).view(pa.string()).dictionary_encode()
        )
        encoded = (memo or SegmentCache(0)).recall(
            segments.dictionary, self._encode_segments
        )
        ids, segment_bounds = flatten_values(encoded.take(segments.indices))
        token_bounds = segment_bounds[np.searchsorted(split_points, bounds)]
        fields = {"token_ids": ids}
        if offsets:
            fields["token_starts"], fields["token_ends"] = self._offsets(
                ids.to_numpy(), token_bounds, content, bounds
            )
        columns = {
            name: list_column(values, token_bounds) for name, values in fields.items()
        }
        decoded = self.decode(columns["token_ids"]) if verify or decode else None
        if verify:
            columns["round_trip"] = pc.equal(decoded, binary_column(content, bounds))
        if decode:
            columns["decoded_bytes"] = decoded
        return struct_column(**columns)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        values, token_bounds = flatten_values(id_lists)
        ids = values.fill_null(-1).to_numpy()
        unk_id = len(self._token_bytes) - 1
        content, bounds = flatten_bytes(
            self._token_bytes.take(np.where((ids >= 0) & (ids < unk_id), ids, unk_id))
        )
        return binary_column(content, bounds[token_bounds])

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        id_chunks = [np.zeros(0, np.int32)]
        for start in range(0, len(segments), _SEGMENTS_PER_CALL):
            words = segments.slice(start, _SEGMENTS_PER_CALL).to_pylist()
            (encoding,) = self.tokenizer.encode_batch_fast(
                [words], is_pretokenized=True, add_special_tokens=False
            )
            id_chunks.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(id_chunks)
        return list_column(
            ids,
            np.searchsorted(
                lengths_to_bounds(self._token_lengths[ids]), flatten_bytes(segments)[1]
            ),
        )

    def _offsets(
        self,
        ids: np.ndarray,
        token_bounds: np.ndarray,
        content: np.ndarray,
        bounds: np.ndarray,
    ) -> np.ndarray:
        cumulative_chars = np.zeros(len(content) + 1, np.int32)
        np.cumsum(content & 0xC0 != 0x80, dtype=np.int32, out=cumulative_chars[1:])
        byte_bounds = lengths_to_bounds(self._token_lengths[ids])
        spans = np.stack(
            [
                cumulative_chars[byte_bounds[:-1] + 1] - 1,
                cumulative_chars[byte_bounds[1:]],
            ]
        )
        return spans - np.repeat(cumulative_chars[bounds[:-1]], np.diff(token_bounds))


def _segment_bounds(content: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return segment bounds, splitting only where the pre-tokenizer regex is guaranteed to split.

    Texts are split before a space adjacent to a non-whitespace character, and between an ASCII letter and a
    following ASCII non-letter.
    """
    is_visible = between(content, "!", "~")
    is_letter = between(content | 0x20, "a", "z")
    # In UTF-8, all non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    is_visible_start = is_visible | (content > 0xC2) & ~between(content, "\xe1", "\xe3")
    after_visible, before_visible, is_boundary = np.zeros((3, len(content) + 1), bool)
    after_visible[1:], before_visible[:-1] = is_visible, is_visible_start
    before_visible[bounds] = False
    is_boundary[:-1] = (content == ord(" ")) & (after_visible[:-1] | before_visible[1:])
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (content[1:] < 0x80)
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)


@cache
def load_vocabulary(path: str | None = None) -> ByteBpe:
    """Load a file of base64-encoded tokens and their ranks. Defaults to ``DEFAULT_RANKS`` in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
    lines = (line.split() for line in file.read_bytes().splitlines() if line)
    return ByteBpe({base64.b64decode(token): int(rank) for token, rank in lines})


def encode_texts(
    docs: DataFrame,
    tokenizer: ByteBpe,
    offsets: bool = True,
    verify: bool = False,
    decode: bool = False,
) -> DataFrame:
    """Encode each full ``text`` as ``token_ids``, adding ``token_starts`` and ``token_ends`` if ``offsets`` is set.

    Offsets are in code points; when a character is split across tokens, each token spans the whole character.
    No special tokens are added. Null and empty texts produce no tokens, and invalid UTF-8 is replaced with U+FFFD.
    The ids can be decoded in the same pass: ``decode`` adds ``decoded_bytes``, and ``verify`` adds a ``round_trip``
    flag indicating whether the decoded bytes match the text.
    Rows are encoded independently. Existing columns with these names are overwritten; all others pass through.
    """
    # The cache is broadcast empty. Each Python worker populates its own copy and reuses it across tasks.
    tokenizer_bc, cache_bc = map(
        prepare_session(docs.sparkSession).sparkContext.broadcast,
        (tokenizer, SegmentCache()),
    )
    result_type = (
        "token_ids array<int>"
        + ", token_starts array<int>, token_ends array<int>" * offsets
    )
    result_type += ", round_trip boolean" * verify + ", decoded_bytes binary" * decode
    encode_udf = make_arrow_udf(
        lambda texts: tokenizer_bc.value.encode(
            texts, offsets, verify, decode, cache_bc.value
        ),
        result_type,
    )
    return with_struct_fields(docs, encode_udf(sanitise_text(F.col("text"))))


def decode_tokens(df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add ``decoded_bytes`` and ``decoded_text`` for each list of ``token_ids``.

    Token bytes are concatenated before UTF-8 decoding, which restores characters split across tokens. If a list
    starts or ends mid-character, the bytes are exact and the text contains U+FFFD. Null and unknown ids decode to
    U+FFFD, and a null list to an empty value. Existing columns with these names are overwritten; others pass through.
    """
    tokenizer_bc = prepare_session(df.sparkSession).sparkContext.broadcast(tokenizer)
    decode_udf = make_arrow_udf(lambda ids: tokenizer_bc.value.decode(ids), "binary")
    decoded_df = df.withColumn("decoded_bytes", decode_udf("token_ids"))
    return decoded_df.withColumn(
        "decoded_text", F.make_valid_utf8(F.col("decoded_bytes").cast("string"))
    )

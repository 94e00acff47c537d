"""Format conversations for fine-tuning, with a loss mask aligned by token offsets.

Each turn is rendered as ``<turn>role<text>content</turn>``. The three control strings are special tokens, so no token
crosses a content boundary. Roles and content are escaped by inserting a backslash before every backslash and after
the ``<`` of every control string. Escaping is lossless and prevents the text from injecting a fake turn.
"""

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from auditmarts.llm.bpe import ByteBpe
from auditmarts.llm.runtime import Batches, prepare_session, sanitise_text

TURN_START, TEXT_START, TURN_END = CONTROL_STRINGS = "<turn>", "<text>", "</turn>"

_ESCAPE_PATTERN = re.compile(
    r"(?=\\)|(?<=<)(?=" + "|".join(control[1:] for control in CONTROL_STRINGS) + ")"
)
_UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_TURN_PATTERN = re.compile(f"{TURN_START}(.*?){TEXT_START}(.*?){TURN_END}", re.DOTALL)
_BATCH_CHARS = 1 << 20
_FORMATTED_SCHEMA = """conv_id long, section long, part int, text string,
    token_ids array<int>, token_starts array<int>, token_ends array<int>, loss_mask array<boolean>"""
_PARSED_SCHEMA = "conv_id long, section long, part int, n_turns long, text string, learned string, formatted_chars long"
_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\\", text) if "\\" in text or "<" in text else text


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def parse_turns(formatted_text: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into unescaped ``(role, text)`` pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted_text)
    ]


def format_conversations(
    turns_df: DataFrame,
    vocabulary: ByteBpe,
    loss_roles: Collection[str] = ("assistant",),
    section_turns: int = 1024,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Render each conversation, tokenise it once, and build a loss mask selecting the content of ``loss_roles``.

    ``turns_df`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The result has
    ``text``, ``token_ids``, the code point offsets ``token_starts`` and ``token_ends``, and ``loss_mask``. Each
    conversation produces one row unless it is very large: a new ``section`` starts every ``section_turns`` turn
    numbers and can run in a separate task, and a new ``part`` starts at the first turn after ``part_chars``
    characters. Turns are never split or dropped.

    Turns are ordered by ``turn`` (nulls first), then by role and text. Duplicate rows are all rendered. A null role or
    text is treated as empty, and rows with a null ``conv_id`` form a single conversation.
    """
    tokenizer = Tokenizer.from_str(vocabulary.tokenizer.to_str())
    tokenizer.add_special_tokens(list(CONTROL_STRINGS))
    broadcast_tokenizer = prepare_session(turns_df.sparkSession).sparkContext.broadcast(
        tokenizer
    )

    def format_rows(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, section), section_rows in groupby(
            rows, itemgetter("conv_id", "section")
        ):
            for part, (text, loss_spans) in enumerate(
                _render_turns(section_rows, loss_roles, part_chars)
            ):
                yield {
                    "conv_id": conv_id,
                    "section": section,
                    "part": part,
                    **_encode_part(broadcast_tokenizer.value, text, loss_spans),
                }

    key_cols = [F.col(name).cast("long") for name in ("conv_id", "turn")]
    sanitised_df = turns_df.select(
        *key_cols,
        *(sanitise_text(F.col(name)).alias(name) for name in ("role", "text")),
    )
    sections_df = sanitised_df.withColumn(
        "section",
        F.call_function("div", F.greatest("turn", F.lit(0)), F.lit(section_turns)),
    )
    sorted_df = sections_df.repartition("conv_id", "section").sortWithinPartitions(
        *sanitised_df.columns
    )
    return _map_rows(sorted_df, format_rows, _FORMATTED_SCHEMA)


def compute_conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute checksums for verifying that formatting round-trips exactly.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text selected by the loss mask. A conversation's parts are hashed incrementally, in order.
    """
    prepare_session(formatted_df.sparkSession)
    parsed_df = _map_rows(
        formatted_df.drop("token_ids"),
        lambda rows: map(_parse_formatted_part, rows),
        _PARSED_SCHEMA,
    )
    sorted_df = parsed_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    return _map_rows(sorted_df, _digest_conversations, _DIGEST_SCHEMA)


def _render_turns(
    turns: Iterable[dict], loss_roles: Collection[str], part_chars: int
) -> Iterator[tuple[str, list]]:
    """Yield each part's rendered text and the sorted character spans that contribute to the loss."""
    fragments, loss_spans, length = [], [], 0
    for turn in turns:
        if length >= part_chars:
            yield "".join(fragments), loss_spans
            fragments, loss_spans, length = [], [], 0
        header = TURN_START + escape(turn["role"]) + TEXT_START
        content = escape(turn["text"])
        if turn["role"] in loss_roles:
            loss_spans.append(
                (length + len(header), length + len(header) + len(content))
            )
        fragments += header, content, TURN_END
        length += len(header) + len(content) + len(TURN_END)
    yield "".join(fragments), loss_spans


def _encode_part(
    tokenizer: Tokenizer, text: str, loss_spans: list[tuple[int, int]]
) -> dict:
    encoding = tokenizer.encode(text, add_special_tokens=False)
    starts, ends = (
        np.fromiter(chain.from_iterable(encoding.offsets), np.int32)
        .reshape(-1, 2)
        .T.copy()
    )
    loss_mask = np.zeros(len(starts), bool)
    for start, end in loss_spans:
        loss_mask[
            np.searchsorted(ends, start, "right") : np.searchsorted(starts, end, "left")
        ] = True
    token_ids = np.array(encoding.ids, np.int32)
    return {
        "text": text,
        "token_ids": token_ids,
        "token_starts": starts,
        "token_ends": ends,
        "loss_mask": loss_mask,
    }


def _parse_formatted_part(row: dict) -> dict:
    text = row["text"]
    turns = parse_turns(row["text"])
    loss_token_spans = np.flatnonzero(
        np.diff(row["loss_mask"], prepend=False, append=False)
    ).reshape(-1, 2)
    return row | {
        "n_turns": len(turns),
        "text": "".join(f"{role}\n{content}\n" for role, content in turns),
        "learned": "".join(
            unescape(text[row["token_starts"][start] : row["token_ends"][end - 1]])
            for start, end in loss_token_spans
        ),
        "formatted_chars": len(text),
    }


def _digest_conversations(rows: Iterator[dict]) -> Iterator[dict]:
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = Counter()
        for part in parts:
            turns_hash.update(part["text"].encode())
            loss_hash.update(part["learned"].encode())
            counts.update(
                n_turns=part["n_turns"], formatted_chars=part["formatted_chars"]
            )
            counts.update(loss_chars=len(part["learned"]))
        yield {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
            **counts,
        }


def _map_rows(
    rows: DataFrame, transform: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``transform`` as dicts, converting array columns to NumPy arrays."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def convert_column(column: pa.Array) -> Iterable:
        return (
            column.to_numpy(zero_copy_only=False)
            if pa.types.is_list(column.type)
            else column.to_pylist()
        )

    def process_batches(batches: Batches) -> Batches:
        input_rows = (
            dict(zip(batch.column_names, row))
            for batch in batches
            for row in zip(*map(convert_column, batch.columns))
        )
        buffered_rows, buffered_chars = [], 0
        for row in transform(input_rows):
            buffered_rows.append(row)
            buffered_chars += sum(
                len(value) for value in row.values() if isinstance(value, str)
            )
            if buffered_chars >= _BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)
                buffered_rows, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)

    return rows.mapInArrow(process_batches, schema)

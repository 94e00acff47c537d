import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from auditmarts.llm.arrays import flatten_bytes
from auditmarts.llm.queries import repeated_bytes
from auditmarts.llm.suffix_dedup import (
    ShardingConfig,
    find_duplicate_spans,
    strip_duplicate_spans,
)
from auditmarts.llm.suffix_levels import TieredSuffixIndex
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    replace_words,
    generate_text,
    read_table,
)
from tests.support import sort_rows, rows_of


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    """Return the document ID, removed byte ranges and retained bytes for each row."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, content in sorted(row for row in encoded_docs if row[0] is not None):
        for offset in range(len(content) - window + 1):
            first_doc_ids.setdefault(content[offset : offset + window], doc_id)
    results = []
    for doc_id, content in encoded_docs:
        duplicate_mask = bytearray(len(content))
        for offset in range(len(content) - window + 1 if doc_id is not None else 0):
            if first_doc_ids[content[offset : offset + window]] < doc_id:
                duplicate_mask[offset : offset + window] = b"x" * window
        retained = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        results.append(
            (
                doc_id,
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                retained,
            )
        )
    return sort_rows(results)


def generate_edge_case_rows() -> list[tuple]:
    rng = random.Random(0)
    base_text = generate_text(1, 300, "cc")
    shared_line = generate_text(2, 12)
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * 49,
        "a" * 50,
        "a" * 51,
        "a" * 400,
        "ab" * 90,
        "\0" * 60,
        "x" + "\0" * 60,
    ]
    texts += [
        base_text,
        base_text,
        *(replace_words(base_text, seed, seed) for seed in range(25)),
    ]
    texts += [
        f"{generate_text(seed, 9)} {shared_line} {generate_text(-seed, 9)}"
        for seed in range(10, 90)
    ]
    texts += [
        base_text[start : start + rng.randint(35, 55)] for start in range(0, 900, 23)
    ]
    texts += ["".join(rng.choices("ab", [30, 1], k=300)) for _ in range(15)]
    texts += [
        generate_text(3, 20) * 3,
        generate_text(4, 20_000) + base_text + generate_text(5, 9000),
        generate_text(4, 20_000)[40_000:],
    ]
    rows = list(zip(rng.sample(range(-300, 300), len(texts)), texts))
    return [
        *rows,
        *rows[12:16],
        (None, base_text),
        (rows[11][0], generate_text(6, 50) + shared_line),
        (400, base_text),
        (400, generate_text(7, 50)),
    ]


@pytest.mark.parametrize(
    "window, sizing",
    [
        (50, ShardingConfig()),
        (50, ShardingConfig(30_000, 16, 5)),
        (17, ShardingConfig(hot_uses=20)),
    ],
)
def test_duplicate_spans_match_brute_force(spark, window, sizing):
    rows = generate_edge_case_rows()
    result = find_duplicate_spans(documents(spark, rows), window, sizing)
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "removed", "kept"]
    actual = [
        (row.doc_id, [tuple(span) for span in row.removed], row.kept)
        for row in result.collect()
    ]
    assert sort_rows(actual) == brute_force(rows, window)


def test_stripping_preserves_utf8_boundaries_and_drops_emptied_documents(spark):
    shared = "s" * 30 + "t" * 30
    rows = [
        (1, f"é{shared}é"),
        (2, f"Щ{shared}è"),
        (3, f" {shared}\n"),
        (4, None),
        (5, ""),
        (6, " "),
        (None, shared),
    ]
    docs = documents(spark, rows)
    stripped = strip_duplicate_spans(docs)
    assert stripped.columns == docs.columns
    assert rows_of(stripped, "doc_id", "text") == [
        (None, shared),
        rows[0],
        (2, "Щè"),
        *rows[3:6],
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_duplicate_spans(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_table(small_dir, "documents")]
    expected = [
        (
            doc_id,
            len(retained) + n_removed,
            n_removed,
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, spans, retained in brute_force(rows, 50)
        for n_removed in [sum(end - start for start, end in spans)]
    ]
    assert rows_of(repeated_bytes(spark, small_dir)) == expected


@settings(max_examples=50, deadline=None)
@given(
    st.lists(
        st.lists(st.text("ab\0é", min_size=4, max_size=12), min_size=1, max_size=4),
        min_size=1,
        max_size=20,
    )
)
def test_index_levels_stay_sorted_compacted_and_deduplicated(batches):
    index, seen = TieredSuffixIndex(depth=4), set()
    for doc_id, chunks in enumerate(batches):
        content, bounds = flatten_bytes(pa.array(chunks))
        offsets = [
            offset
            for start, end in zip(bounds, bounds[1:])
            for offset in range(start, end - 3)
        ]
        matched = index.add(content, bounds, np.full(len(chunks), doc_id))
        assert matched.tolist() == [
            offset
            for offset in offsets
            if content[offset : offset + 4].tobytes() in seen
        ]
        seen |= {content[offset : offset + 4].tobytes() for offset in offsets}
    prefixes_by_level = [
        [level.content[offset : offset + 4].tobytes() for offset in level.suffixes]
        for level in index.levels
    ]
    size_classes = [level.size_class for level in index.levels]
    assert all(prefixes == sorted(prefixes) for prefixes in prefixes_by_level)
    assert sorted(sum(prefixes_by_level, [])) == sorted(seen)
    assert size_classes == sorted(set(size_classes), reverse=True)

"""Tests for benchmark decontamination. The benchmark items and paraphrases defined here are synthetic."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from auditmarts.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contamination,
    longest_common_subsequence,
)
from auditmarts.llm.latent import TERM_DTYPE, Passages, fit_idf, fit_projection
from auditmarts.llm.queries import contaminated_documents
from auditmarts.sources.inputs import literal_rows
from tests.llm.corpora import (
    documents,
    replace_words,
    generate_text,
    read_table,
    with_conflicting_columns,
)
from tests.support import rows_of


def benchmark(spark, rows):
    return with_conflicting_columns(
        literal_rows(spark, rows, "item_id long, text string, answer string")
    )


def embed_passage(passage: str, seed: int, prefix_words: int = 100) -> str:
    return f"{generate_text(1000 + seed, prefix_words + seed % 16)} {passage} {generate_text(5000 + seed, 50)}"


def test_detects_quotes_and_paraphrases_but_not_superficial_matches(spark):
    item = generate_text(0, 40)
    answer = "forty two and a half"
    words = item.split()
    paraphrase = " ".join(
        "other" if i % 5 < 2 else word for i, word in enumerate(words)
    )
    passages = {
        1: item,
        2: "“" + ",\n".join(words).upper() + "”",
        3: replace_words(item, 0, 8).replace(" ", " also ", 6),
        4: f"{paraphrase}: {answer}",
        5: " ".join(words[8:30]),
        6: paraphrase,
        7: " ".join(random.Random(0).sample(words, len(words))),
        8: answer,
    }
    rows = [
        (doc_id, embed_passage(passage, doc_id)) for doc_id, passage in passages.items()
    ]
    rows += [
        rows[0],
        (9, embed_passage(item, 9, 100_000)),
        (10, None),
        (11, ""),
        (12, "too short"),
        (None, item),
    ]
    items = [(0, item, answer)] * 2 + [
        (seed, generate_text(seed, 30), None) for seed in range(1, 50)
    ]
    leaks = find_leaks(
        documents(spark, rows),
        benchmark(spark, [*items, (50, None, None), (51, "too short", None)]),
    )
    actual = rows_of(leaks, "doc_id", "item_id", "answer_found", "overlap")
    assert [row[:3] for row in actual] == [
        (doc_id, 0, doc_id == 4) for doc_id in (1, 2, 3, 4, 5, 9)
    ]
    assert [row[3] for row in actual[:3]] == [1.0, 1.0, 0.8]


def test_recall_on_sharded_benchmark_with_far_more_items_than_dimensions(spark):
    items = [(seed, generate_text(seed, 12 + seed % 50), None) for seed in range(900)]
    docs = documents(
        spark, [(seed, embed_passage(text, seed)) for seed, text, _ in items]
    )
    actual = rows_of(
        find_leaks(docs, benchmark(spark, items), part_bytes=120_000),
        "doc_id",
        "item_id",
    )
    assert all(doc_id == item_id for doc_id, item_id in actual)
    assert len(actual) >= 0.99 * len(items)


def test_handles_empty_tables_and_duplicate_items(spark):
    docs = documents(spark, [(1, generate_text(0, 20)), (2, None)])
    duplicate_items = [(5, generate_text(0, 20), None), (4, generate_text(0, 20), None)]
    assert rows_of(flag_contamination(docs, benchmark(spark, duplicate_items))) == [
        (1, True, 4, 1.0),
        (2, False, None, None),
    ]
    assert flag_contamination(
        documents(spark, []), benchmark(spark, duplicate_items)
    ).isEmpty()
    for unusable_items in ([], [(1, "?!", None)]):
        assert rows_of(
            drop_contaminated(docs, benchmark(spark, unusable_items))
        ) == rows_of(docs)


def test_randomised_svd_approximates_exact_svd(spark):
    rng = np.random.default_rng(0)
    texts = [
        (1 + 20 * (row % 5) + rng.integers(20, size=64)).astype(TERM_DTYPE)
        for row in range(100)
    ]
    passages = Passages.of(np.concatenate(texts), np.arange(101) * 64)
    corpus = literal_rows(spark, [(text.tobytes(),) for text in texts], "terms binary")
    projection = fit_projection(
        corpus, passages, fit_idf(corpus, passages, 101), rank=5
    )
    frequencies = 2 * passages.frequencies(101)
    idf = np.log((frequencies[0] + 1) / frequencies[1:])
    counts = np.array(
        [np.bincount(block, minlength=101)[1:] for block in passages.blocks]
    )
    counts = counts[:-1] + counts[1:]
    exact = np.linalg.svd(counts * idf, compute_uv=False)[:5]
    assert np.linalg.svd(counts @ projection[1:], compute_uv=False) == pytest.approx(
        exact, rel=0.01
    )


@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 4), max_size=80)
)
def test_lcs_length_matches_dynamic_programming_reference(pattern, text):
    row = [0] * (len(text) + 1)
    for pattern_token in pattern:
        prev_row, row = row, [0]
        for i, text_token in enumerate(text):
            row.append(
                prev_row[i] + 1
                if pattern_token == text_token
                else max(row[i], prev_row[i + 1])
            )
    assert longest_common_subsequence(pattern, text) == row[-1]


def test_query_flags_benchmark_quotes_but_not_unrelated_documents(spark, sample_dir):
    def extract_ngrams(text: str, n: int) -> set:
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}

    def find_overlapping_docs(n: int) -> set:
        benchmark_ngrams = set().union(
            *(
                extract_ngrams(item["text"], n)
                for item in read_table(sample_dir, "benchmark")
            )
        )
        return {
            row["doc_id"]
            for row in read_table(sample_dir, "documents")
            if extract_ngrams(row["text"], n) & benchmark_ngrams
        }

    flagged = {
        row.doc_id
        for row in contaminated_documents(spark, sample_dir)
        .where("contaminated")
        .collect()
    }
    assert set() < find_overlapping_docs(13) <= flagged <= find_overlapping_docs(6)


def test_detects_minimum_length_quote_at_every_offset(spark):
    def extract_ngrams(text: str, n: int) -> list[str]:
        words = text.split()
        return [" ".join(words[i : i + n]) for i in range(len(words) - n + 1)]

    items = [(seed, generate_text(seed, 30 + 2 * seed), None) for seed in range(20)]
    quotes = [
        quote
        for _, text, _ in items
        for n in (12, 13)
        for quote in extract_ngrams(text, n)
    ]
    rows = [
        (doc_id, embed_passage(quote, doc_id)) for doc_id, quote in enumerate(quotes)
    ] + [(-1, quotes[-1])]
    item_id_by_quote = {
        quote: item_id
        for item_id, text, _ in items
        for quote in extract_ngrams(text, 13)
    }
    expected = {
        (doc_id, item_id_by_quote[quote])
        for doc_id, text in rows
        for quote in extract_ngrams(text, 13)
        if quote in item_id_by_quote
    }
    actual = rows_of(
        find_leaks(documents(spark, rows), benchmark(spark, items)), "doc_id", "item_id"
    )
    assert len(actual) == len(expected) and set(actual) == expected


def test_detects_all_verbatim_and_paraphrased_items_in_large_shard(spark):
    items = [
        (item_id, generate_text(100_000 + item_id, 6 + item_id % 54), None)
        for item_id in range(3200)
    ]
    rows = [(item_id, embed_passage(text, item_id)) for item_id, text, _ in items]
    rows += [
        (
            ~item_id,
            embed_passage(
                replace_words(text, item_id, len(text.split()) // 4), item_id
            ),
        )
        for item_id, text, _ in items
    ]
    actual = rows_of(
        find_leaks(documents(spark, rows), benchmark(spark, items)),
        "doc_id",
        "item_id",
        "overlap",
    )
    verbatim_count = sum(
        doc_id == item_id and overlap == 1 for doc_id, item_id, overlap in actual
    )
    paraphrase_count = sum(doc_id == ~item_id for doc_id, item_id, _ in actual)
    assert (verbatim_count, paraphrase_count) == (len(items), len(items))


def test_leaks_match_brute_force(spark):
    def join_padded(words: list[str]) -> str:
        return f" {' '.join(words)} "

    def compute_best_overlap(
        text: list[str], item: list[str], answer: list[str]
    ) -> float:
        best, margin = 0, len(item) + len(answer)
        ngrams = [join_padded(item[i : i + 13]) for i in range(len(item) - 12)]
        for start in range(-16, len(text), 16):
            window = text[max(start - margin, 0) : start + 32 + margin]
            overlap, window_text = longest_common_subsequence(item, window) / len(
                item
            ), join_padded(window)
            if overlap >= (
                0.5 if join_padded(answer or item[-5:]) in window_text else 0.7
            ) or any(ngram in window_text for ngram in ngrams):
                best = max(best, overlap)
        return best

    items = [
        (
            seed,
            generate_text(seed, 6 + 2 * seed),
            generate_text(500 + seed, (0, 1, 7)[seed % 3]),
        )
        for seed in range(18)
    ]
    items.append((18, "ka ki ka ki ka ki ku ku", ""))
    passages = [
        f"{replace_words(text, tenths, len(text.split()) * tenths // 10)} {answer}"
        for _, text, answer in items
        for tenths in range(7)
    ]
    rows = [
        (doc_id, embed_passage(passage, doc_id, 0))
        for doc_id, passage in enumerate(passages)
    ]
    expected = [
        (doc_id, item_id, overlap)
        for doc_id, text in rows
        for item_id, item, answer in items
        if (overlap := compute_best_overlap(text.split(), item.split(), answer.split()))
    ]
    actual = rows_of(
        find_leaks(documents(spark, rows), benchmark(spark, items)),
        "doc_id",
        "item_id",
        "overlap",
    )
    assert len(actual) == len(expected) and set(actual) == set(expected)

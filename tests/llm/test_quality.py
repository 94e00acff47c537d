"""Tests for quality and toxicity filtering. The low-quality and toxic texts defined here are synthetic."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from auditmarts.llm.quality import apply_site_priors, classify_documents
from auditmarts.llm.queries import corpus_table, document_quality
from auditmarts.sources.inputs import literal_rows
from tests.llm.corpora import (
    replace_words,
    generate_text,
    read_table,
    with_conflicting_columns,
)
from tests.support import rows_of


def run_quality_filter(spark, docs, labels):
    docs = with_conflicting_columns(
        literal_rows(spark, docs, "doc_id long, host string, path string, text string")
    )
    return classify_documents(
        docs,
        with_conflicting_columns(
            literal_rows(spark, labels, "doc_id long, quality int, toxic int")
        ),
    )


def test_site_prior_shifts_borderline_scores_more_for_large_sites(spark):
    site_counts = {
        ("good", "/"): (95, 5),
        ("bad", "/"): (5, 95),
        ("sparse", "/"): (0, 1),
        (None, None): (0, 0),
    }
    site_counts |= {
        ("good", "/spam"): (0, 30),
        ("good", "/new"): (0, 0),
        ("bad", "/new"): (0, 0),
    }
    site_counts |= {(f"other{i}", "/"): (10 + i % 3, 10 - i % 3) for i in range(20)}
    rows = [
        (*site, logit)
        for site, (n_good, n_bad) in site_counts.items()
        for logit in [0.0, *[5.0] * n_good, *[-5.0] * n_bad]
    ]
    scored = apply_site_priors(
        literal_rows(spark, rows, "host string, path string, fit double"), {"fit": 0.5}
    )
    borderline = {
        (row.host, row.path): row.fit_score for row in scored.where("fit = 0").collect()
    }
    # The prior has a pseudocount of at least 1, so one bad document on the same site can at most halve a 0.5 score.
    assert (
        borderline["bad", "/"]
        < 0.1
        < 0.25
        < borderline["sparse", "/"]
        < borderline[None, None]
        < borderline["good", "/"]
    )
    assert (
        borderline["bad", "/new"] < 0.2
        and borderline["good", "/spam"] < 0.2 < 0.65 < borderline["good", "/new"]
    )
    assert borderline[None, None] == pytest.approx(
        np.mean([1 / (1 + math.exp(-row[2])) for row in rows]), abs=1e-3
    )
    assert (
        scored.where("host = 'bad' AND fit = 5").agg(F.min("fit_score")).first()[0]
        > 0.5
    )


def test_classifies_edge_case_rows(spark):
    templates = [
        ("{}", 1, 0),
        ("{}", 1, 0),
        ("{} you grobnik", 1, 1),
        ("$$$ {} !!! $$$ ### %%% *** &&&", 0, 0),
    ]
    docs = [
        (doc_id, "h", "/", templates[doc_id % 4][0].format(generate_text(doc_id, 20)))
        for doc_id in range(200)
    ]
    labels = [(doc_id, *templates[doc_id % 4][1:]) for doc_id in range(160)] + [
        (0, None, 0),
        (1, 1, None),
        (None, 1, 1),
    ]
    edge_cases = [
        (300, None, None, None),
        (301, "h", None, ""),
        (302, None, "/", generate_text(0, 100_000)),
    ]
    edge_cases += [(None, "h", "/", "a")] * 2
    result = rows_of(run_quality_filter(spark, docs + edge_cases, labels))
    assert len(result) == 205 and all(
        0 <= score <= 1 for row in result for score in row[3:]
    )
    assert [row[1:3] for row in result[162:202]] == [
        (True, False),
        (True, False),
        (False, True),
        (False, False),
    ] * 10


def test_handles_empty_labels_or_documents(spark):
    unlabelled = run_quality_filter(spark, [(1, "h", "/", "text")], [])
    assert rows_of(unlabelled, "keep", "quality_score", "toxic_score") == [
        (True, 0.5, 0.5)
    ]
    assert run_quality_filter(spark, [], []).isEmpty()


def test_held_out_accuracy(spark, data_root):
    docs, labels = (
        corpus_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    scored = classify_documents(
        docs, labels.where("doc_id % 3 != 0"), host="source", path="lang"
    )
    rows = scored.join(labels.where("doc_id % 3 = 0"), "doc_id").collect()
    assert np.mean([(row.quality_score >= 0.5) == row.quality for row in rows]) > 0.95
    assert np.mean([row.is_toxic == row.toxic for row in rows]) > 0.94
    assert np.mean([row.keep for row in rows if row.quality and not row.toxic]) > 0.98


def test_query_classifies_every_document(spark, small_dir):
    expected = sorted((row["doc_id"],) for row in read_table(small_dir, "documents"))
    assert (
        rows_of(document_quality(spark, small_dir).where("keep IS NOT NULL"), "doc_id")
        == expected
    )


@pytest.mark.parametrize("copies_are_toxic", [0, 1])
def test_detects_toxicity_when_near_duplicates_are_a_third_of_training_data(
    spark, copies_are_toxic
):
    def make_text(seed: int, is_toxic: bool) -> str:
        return f"{generate_text(seed, 30)} {'grobnik' if is_toxic else 'melodin'}{'abcdefghij'[seed // 20 % 10]}"

    rows = [
        (make_text(seed, seed % 20 == 0), 1, int(seed % 20 == 0))
        for seed in range(1600)
    ]
    rows += [
        (replace_words(generate_text(0, 361, "bb"), seed, 3), 0, copies_are_toxic)
        for seed in range(800)
    ]
    labels = [(doc_id, *row[1:]) for doc_id, row in enumerate(rows)]
    docs = [(doc_id, "h", "/", row[0]) for doc_id, row in enumerate(rows)]
    docs += [
        (doc_id, "h", "/", make_text(doc_id, doc_id % 20 == 0))
        for doc_id in range(3000, 4000)
    ]
    flagged = rows_of(
        run_quality_filter(spark, docs, labels).where("doc_id >= 3000 AND is_toxic"),
        "doc_id",
    )
    assert len(flagged) == 50 and all(doc_id % 20 == 0 for (doc_id,) in flagged)

import zlib

import numpy as np
import pytest

from auditmarts.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_identified,
    make_codewords,
)
from auditmarts.llm.queries import predicted_languages
from auditmarts.sources.inputs import literal_rows
from tests.llm.corpora import SYLLABLES, documents, generate_text, read_table
from tests.support import rows_of


def fit_model(spark, rows) -> LanguageModel:
    return fit_language_model(
        literal_rows(spark, rows, "lang string, text string"), texts_per_language=60
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, generate_text(seed, 30, language))
        for language in SYLLABLES
        for seed in range(80)
    ]
    return fit_model(
        spark, [*rows, *rows[:5], (None, "unlabelled"), ("dd", None), ("dd", "123")]
    )


def test_handles_edge_case_texts(spark, model):
    # Classifying only the prefix would misidentify this text as the first language.
    long_text = f"{generate_text(0, 20_000)} {generate_text(1, 200_000, 'bb')}"
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 ?!"),
            (4, long_text),
            *[(None, generate_text(99, 20, "cc").upper())] * 2,
        ],
    )
    result = rows_of(
        identify_languages(docs, model), "doc_id", "lang_pred", "ambiguous", "score"
    )
    assert result[2:5] == [(doc_id, "und", False, 0.0) for doc_id in (1, 2, 3)]
    assert [row[1:3] for row in result[:2] + result[5:]] == [
        ("cc", False),
        ("cc", False),
        ("bb", False),
    ]
    identified = filter_identified(docs, model)
    assert (identified.columns, rows_of(identified, "doc_id")) == (
        docs.columns,
        [(None,), (None,), (4,)],
    )


def test_mixed_language_text_is_ambiguous_at_intermediate_ratios(spark, model):
    mixed_rows = [
        (
            aa_words,
            f"{generate_text(100, aa_words, 'aa')} {generate_text(101, 400 - aa_words, 'bb')}",
        )
        for aa_words in range(0, 401, 2)
    ]
    result = rows_of(
        identify_languages(documents(spark, mixed_rows), model),
        "doc_id",
        "lang_pred",
        "ambiguous",
        "score",
    )
    assert (result[0][1:3], result[-1][1:3]) == (("bb", False), ("aa", False))
    assert 0.3 < max(score for _, _, ambiguous, score in result if ambiguous) < 0.65


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0.0)), ([("aa", "kaki")], ("aa", 1.0))]
)
def test_handles_fewer_than_two_languages(spark, rows, expected):
    model = fit_model(spark, rows)
    assert rows_of(
        identify_languages(documents(spark, [(1, "word")]), model), "lang_pred", "score"
    ) == [expected]
    assert identify_languages(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("languages, wrong_bits", [(4, 1), (6, 7), (40, 8)])
def test_decoding_corrects_bit_errors(languages, wrong_bits):
    codewords = make_codewords(languages)
    outputs = codewords * np.where(np.arange(codewords.shape[1]) < wrong_bits, -3, 3)
    model = LanguageModel((), codewords, np.zeros(0), np.ones(codewords.shape))
    assert model.losses(outputs).argmin(axis=1).tolist() == list(range(languages))


def test_decoding_downweights_unreliable_bits():
    codewords = np.array([[1.0, 1, 1], [-1, -1, -1]])
    outputs = np.array([[2.0, -2, -2]])
    for reliability, expected in (([1, 1, 1], 1), ([10, 1, 1], 0)):
        assert (
            LanguageModel((), codewords, np.zeros(0), np.array([reliability] * 2))
            .losses(outputs)
            .argmin()
            == expected
        )


def test_held_out_accuracy(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_table(sample_dir, "documents")}
    rows = predicted_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )

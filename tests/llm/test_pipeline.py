import corpus_pipeline
from auditmarts.llm.bpe import load_vocabulary
from auditmarts.sources.inputs import literal_rows
from auditmarts.sources.storage import materialize
from tests.llm.corpora import (
    SYLLABLES,
    replace_words,
    generate_text,
    with_conflicting_columns,
    write_like,
)
from tests.support import sort_rows, rows_of

# Synthetic data: a passage shared by two documents and a benchmark item quoted by one.
PASSAGE = generate_text(500, 60)
ITEM = generate_text(501, 30)
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 200, language), language)
    for doc_id, language in enumerate([*SYLLABLES] * 20)
]
INJECTED_DOCS = [
    (100, None, None),
    (101, "", "aa"),
    (102, "12345", "aa"),
    (103, CLEAN_DOCS[0][1], "aa"),
    (104, replace_words(CLEAN_DOCS[3][1], 0, 2), None),
    (None, generate_text(510, 50), "aa"),
    CLEAN_DOCS[5],
    (105, f"{generate_text(502, 100)}\n{PASSAGE}", "aa"),
    (106, f"{PASSAGE} {generate_text(503, 100)}", None),
    (107, f"{generate_text(504, 50_000)} {ITEM}", "aa"),
]


def test_each_stage_removes_only_expected_content(spark, small_dir, tmp_path):
    write_like(
        tmp_path, small_dir, "benchmark", [{"item_id": 1, "text": ITEM}, {"item_id": 2}]
    )
    rows = [(*row, None, None) for row in CLEAN_DOCS + INJECTED_DOCS]
    docs = with_conflicting_columns(
        literal_rows(
            spark,
            rows,
            "doc_id long, text string, lang string, source string, n_chars long",
        )
    )
    remaining_ids = [row[0] for row in rows]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[100, 101, 102], [103, 104, None, 5], [], [107], []]
    ):
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert rows_of(docs, "doc_id") == sort_rows(
            (doc_id,) for doc_id in remaining_ids
        ), name
        assert docs.dtypes == input_dtypes or name == "byte_bpe"
    expected_texts = {
        doc_id: text for doc_id, text, _ in CLEAN_DOCS + INJECTED_DOCS
    } | {106: f" {generate_text(503, 100)}"}
    for row in docs.collect():
        assert (
            row.round_trip
            and row.token_ids
            == load_vocabulary().tokenizer.encode(expected_texts[row.doc_id]).ids
        )


def test_pipeline_handles_empty_tables(spark, small_dir, tmp_path):
    for name in ("documents", "benchmark"):
        write_like(tmp_path, small_dir, name, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

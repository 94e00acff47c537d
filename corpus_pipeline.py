"""Five-stage pipeline from raw documents to token IDs. Each stage consumes the previous stage's full output.

A stage takes the Spark session, the documents and the corpus directory. All but the last preserve the input
columns. Empty input produces empty output; each stage documents how it handles other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditmarts.llm.bpe import encode_texts, load_vocabulary
from auditmarts.llm.decontamination import drop_contaminated
from auditmarts.llm.jaccard import SimilarityConfig, drop_near_duplicates
from auditmarts.llm.language import fit_language_model, filter_identified
from auditmarts.llm.queries import corpus_table
from auditmarts.llm.runtime import Workspace
from auditmarts.llm.suffix_dedup import strip_duplicate_spans
from auditmarts.sources.inputs import InputFolder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on documents with a ``lang`` label and drop documents whose language is unidentified.

    Null texts and texts with no letters are dropped. Duplicate rows get the same result.
    """
    return filter_identified(docs, fit_language_model(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` per near-duplicate cluster (80% Jaccard similarity on five-word shingles).

    Rows are deduplicated by ID and null IDs are dropped. Null and empty texts never match and are retained.
    """
    return drop_near_duplicates(docs, SimilarityConfig(width=5, percent=80))


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of at least 50 bytes that also occur in a document with a smaller ID, and recompute ``n_chars``.

    Documents that lose all their text are dropped. Null and empty texts, and rows with a null ID, pass through.
    """
    return strip_duplicate_spans(docs, min_bytes=50).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of documents containing an item from the ``benchmark`` table. Null and empty texts are retained."""
    return drop_contaminated(
        docs, InputFolder(spark, sf_dir, declared=False)["benchmark"]
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs and whether they decode to the original text. Null text produces no tokens."""
    df = docs.select("doc_id", "lang", "source", "text")
    encoded = encode_texts(df, load_vocabulary(), offsets=False, verify=True)
    return encoded.drop("text").withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language_id", identify_language),
    ("jaccard_dedup", deduplicate_documents),
    ("suffix_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table, writing each result as Parquet for the next stage to read."""
    docs = corpus_table(spark, sf_dir, "documents")
    with Workspace(spark, "pipeline") as workspace:
        for _, stage in STAGES[:-1]:
            docs = workspace.table(stage(spark, docs, sf_dir))
        return workspace.result(STAGES[-1][1](spark, docs, sf_dir))

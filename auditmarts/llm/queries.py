"""Queries that run each operator with production settings on a folder of corpus tables named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditmarts.llm.bpe import encode_texts, load_vocabulary
from auditmarts.llm.decontamination import flag_contamination
from auditmarts.llm.jaccard import SimilarityConfig, cluster_near_duplicates
from auditmarts.llm.language import fit_language_model, identify_languages
from auditmarts.llm.neighbours import nearest_neighbours
from auditmarts.llm.quality import classify_documents
from auditmarts.llm.suffix_dedup import find_duplicate_spans
from auditmarts.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from auditmarts.llm.warc import archive_pages, base32_sha1, read_warc
from auditmarts.sources.inputs import InputFolder, literal_rows
from auditmarts.sources.storage import create_scratch_folder

# Each rule is (verdict, host, path).
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning it across all cores if its files yield too few partitions."""
    df = InputFolder(spark, data_dir, declared=False)[name]
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = corpus_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    predictions = identify_languages(
        docs, fit_language_model(docs.where(~F.col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read them back, summarising responses from payloads and revisits from headers."""
    folder = create_scratch_folder(spark, "archive")
    archive_pages(corpus_table(spark, data_dir, "pages"), folder)
    responses = read_warc(spark, folder, ["page_id", "record_type", "payload"]).where(
        "record_type = 'response'"
    )
    header_columns = [
        "page_id",
        "payload_length",
        "payload_digest",
        "record_type",
        "refers_to_page_id",
    ]
    revisits = read_warc(spark, folder, header_columns).where("record_type = 'revisit'")
    return responses.select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        "record_type",
        F.lit(None).cast("long").alias("refers_to"),
    ).union(
        revisits.withColumn(
            "payload_digest", F.substring_index("payload_digest", ":", -1)
        )
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict of ``URL_RULES`` for each page."""
    rules = literal_rows(spark, URL_RULES, "verdict string, host string, path string")
    pages = InputFolder(spark, data_dir, declared=False)["pages"].select(
        "page_id", "url"
    )
    return apply_url_rules(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose ``vec_id`` is a multiple of 20."""
    vectors = InputFolder(spark, data_dir, declared=False)["embeddings"]
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the matching item."""
    benchmark = InputFolder(spark, data_dir, declared=False)["benchmark"]
    return flag_contamination(corpus_table(spark, data_dir, "documents"), benchmark)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and hash its token ids and decoded bytes."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    vocabulary = load_vocabulary()
    return encode_texts(docs, vocabulary, offsets=False, decode=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and toxicity, using ``source`` as the host and ``lang`` as the path."""
    labels = InputFolder(spark, data_dir, declared=False)["labels"]
    return classify_documents(
        corpus_table(spark, data_dir, "documents"), labels, host="source", path="lang"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a 90% Jaccard similarity threshold over three-word shingles."""
    return cluster_near_duplicates(
        corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(width=3, percent=90),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's spans of 50 or more bytes duplicated from an earlier one, and hash the remainder."""
    deduped_df = find_duplicate_spans(
        corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        min_bytes=50,
    )
    num_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    return deduped_df.select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

"""Read WARC archives and write web pages as WARC records with deduplicated payloads."""

import string
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditmarts.llm.runtime import Workspace, prepare_session
from auditmarts.llm.warc_source import COLUMNS, WarcDataSource
from auditmarts.operators.joins import lookup_join

# Standard WARC profile for a revisit record whose payload is stored in another record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_PAGE_COLUMNS = {
    "page_id": "long",
    "refers_to_page_id": "long",
    "payload_length": "long",
}
_REGISTERED_KEY = "auditmarts.warc.registered"


def register_source(spark: SparkSession) -> SparkSession:
    """Register the ``warc`` data source and make the session active for the calling thread."""
    # Spark resolves Python data sources through the thread's active session, which is unset in new threads.
    getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
        spark._jsparkSession
    )
    if prepare_session(spark).conf.get(_REGISTERED_KEY, None) is None:
        spark.dataSource.register(WarcDataSource)
        spark.conf.set(_REGISTERED_KEY, True)
    return spark


def read_warc(
    spark: SparkSession, path: str, columns: Sequence[str] = tuple(COLUMNS), **options
) -> DataFrame:
    """Read ``.warc`` and ``.warc.gz`` files at or below ``path``, one row per record. Missing headers are null.

    Filters on header columns are applied before a record's block is read, and blocks are decoded only if ``columns``
    includes ``payload`` or ``http_head``. The payload is the body as transmitted. Corrupt data fails the read or,
    with ``skip_damaged``, causes the rest of the affected file split to be skipped.

    Spark keeps one set of pushed-down filters per loaded source, so call this once for each scan in a query.
    """
    types = COLUMNS | _PAGE_COLUMNS
    schema = ", ".join(
        f"`{name}` {types.get(name, 'string')}"
        for name in dict.fromkeys(["offset", *columns])
    )
    records = (
        register_source(spark)
        .read.format("warc")
        .schema(schema)
        .options(**options)
        .load(path)
    )
    # Always push down a predicate; otherwise Spark would reuse the reader from the last filtered query.
    return records.where(F.col("offset") >= 0).select(*columns)


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    **options,
) -> None:
    """Append one record per row of ``pages`` to the archives in ``output_dir``, with UTF-8 ``html`` as the payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` is written as a
    response and the others as revisit records referring to it. Null ``html`` becomes an empty payload and a null
    ``url`` becomes ``about:blank``. Duplicate rows are all written, and a row with a null id is always a response.
    Other input columns are ignored. In addition to the standard headers, records have the columns ``page_id``,
    ``refers_to_page_id`` and ``payload_length``.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    # Deduplicate on SHA-256. SHA-1 is vulnerable to collision attacks, so it is only used for the digest header.
    payloads = payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))
    with Workspace(register_source(pages.sparkSession), "warc") as workspace:
        digests = workspace.table(
            payloads.where(F.length("payload") >= min_revisit_bytes).select(
                "page_id", "content"
            )
        )
        originals = digests.groupBy("content").agg(F.max("page_id").alias("original"))
        revisits = workspace.table(
            lookup_join(digests, originals, "content")
            .where("page_id < original")
            .distinct()
        )
        records = _records(
            lookup_join(payloads, revisits, ["page_id", "content"]),
            captured_at or datetime.now(UTC),
        )
        records.write.format("warc").options(**options).mode("append").save(output_dir)


def base32_sha1(payload: Column) -> Column:
    """Return the SHA-1 digest in upper-case Base32, as used in WARC headers."""
    digest = F.sha1(payload)
    digits = F.concat(
        *(
            F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 41, 10)
        )
    )
    return F.translate(
        digits,
        (string.digits + string.ascii_uppercase)[:32],
        string.ascii_uppercase + "234567",
    )


def _records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    is_revisit = F.col("original").isNotNull()

    def build_record_id(id_col: str) -> Column:
        digest = F.md5(F.concat_ws(" ", F.lit(date), F.col(id_col), F.hex("content")))
        return F.regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    return pages.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        build_record_id("page_id").alias("record_id"),
        F.lit(date).alias("date"),
        F.coalesce(F.make_valid_utf8("url"), F.lit("about:blank")).alias("target_uri"),
        F.concat(F.lit("sha1:"), base32_sha1(F.col("payload"))).alias("payload_digest"),
        F.when(is_revisit, build_record_id("original")).alias("refers_to"),
        F.when(is_revisit, REVISIT_PROFILE).alias("profile"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        "page_id",
        F.col("original").alias("refers_to_page_id"),
        F.length("payload").alias("payload_length"),
        F.format_string(_HTTP_HEADER_TEMPLATE, F.length("payload")).alias("http_head"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )

"""Load the CSV feed of financial controlling figures by full refresh or upsert."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditmarts.jobs.outcome import Outcome
from auditmarts.operators.versions import keep_max_per_key
from auditmarts.plans.landing import (
    LOAD_PATTERNS,
    filter_accepted_records,
    parse_feed,
    rejected_records,
)
from auditmarts.sources.files import read_unpacked_records, unpack_records
from auditmarts.sources.inputs import InputFolder
from auditmarts.sources.keyed import UpsertTable, read_current_rows
from auditmarts.sources.published import Table
from auditmarts.sources.storage import materialized, temporary_folder
from auditmarts.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FEED_MERGE_KEY = ("unit_path", "period", "measure")
DELIVERY_ORDER = ("landed_at", "file_path", "record_no")


def load_feed(records_df: DataFrame, warehouse: Warehouse) -> Outcome:
    """Quarantine invalid records with their rejection reason, then overwrite ``feed`` with the valid records."""
    parsed_df = parse_feed(records_df)
    rejected_count = warehouse.control.table("feed_rejects").replace(
        rejected_records(parsed_df)
    )
    loaded_count = warehouse.replica.table("feed").replace(
        filter_accepted_records(parsed_df)
    )
    log.info("loaded %d feed records and rejected %d", loaded_count, rejected_count)
    return Outcome({"feed": loaded_count, "feed_rejects": rejected_count})


def merge_feed(staged_df: DataFrame, target: Table) -> None:
    """Upsert a batch of staged records into a table with one row per merge key, writing only the affected keys.

    Delivery metadata is stored with each row and the latest delivery takes precedence, so merges are
    idempotent and batches can arrive out of order.
    """
    valid_df = filter_accepted_records(parse_feed(staged_df), *DELIVERY_ORDER).dropna(
        subset=FEED_MERGE_KEY
    )
    with materialized(valid_df, "feed-batch") as batch_df:
        table = UpsertTable(target, FEED_MERGE_KEY, batch_df.schema)
        table.update(
            keep_max_per_key(
                batch_df.unionByName(table.rows_of(batch_df)),
                FEED_MERGE_KEY,
                DELIVERY_ORDER,
            )
        )


def csv_feed_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpack the landed files, load the feed files by column position, and return the loaded table."""
    warehouse = Warehouse(spark, output_dir)
    staged_df = InputFolder(spark, data_dir)["staged_records"]
    with temporary_folder(spark, "landed-files") as folder:
        unpack_records(staged_df, folder)
        load_feed(
            read_unpacked_records(spark, folder, LOAD_PATTERNS["feed"]), warehouse
        )
    return warehouse.replica["feed"]


def csv_feed_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the feed without loading it, then quarantine and return the rejected records."""
    table = Warehouse(spark, output_dir).control.table("feed_rejects")
    table.replace(
        rejected_records(parse_feed(InputFolder(spark, data_dir)["staged_records"]))
    )
    return table.read()


def feed_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert all feed deliveries and return the latest record for each merge key.

    The backlog is split into ``batches`` ranges by landing time, so a failure loses at most one batch of work.
    """
    staged_df = InputFolder(spark, data_dir)["staged_records"]
    table = Warehouse(spark, output_dir).replica.table("feed_figures")
    landed_micros = F.unix_micros("landed_at")
    quantiles = [batch_id / batches for batch_id in range(1, batches)]
    boundaries = (
        staged_df.agg(F.percentile_approx(landed_micros, quantiles)).first()[0]
        if quantiles
        else None
    )
    batch_id_col = sum(
        ((landed_micros > boundary).cast("int") for boundary in boundaries or ()),
        F.lit(0),
    )
    for batch_id in range(batches):
        merge_feed(staged_df.where(batch_id_col == batch_id), table)
    return read_current_rows(table).drop("landed_at")

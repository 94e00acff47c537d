"""Nightly account reconciliation. The job only writes tables and never modifies a real account."""

import logging

from pyspark.sql import DataFrame, SparkSession

from auditmarts.jobs.outcome import Outcome
from auditmarts.plans import accounts
from auditmarts.sources.inputs import InputFolder
from auditmarts.sources.warehouse import Warehouse, publish_all

log = logging.getLogger(__name__)


def snapshot_accounts(listing: DataFrame, warehouse: Warehouse) -> int:
    """Overwrite ``account_snapshot`` with the typed account listing and return its row count."""
    return warehouse.replica.table("account_snapshot").replace(
        accounts.cast_account_columns(listing)
    )


def reconcile_accounts(
    listing: DataFrame, auditor: DataFrame, warehouse: Warehouse
) -> Outcome:
    """Snapshot the accounts, then publish the accounts to drop, the accounts to create and the resulting state.

    Also publishes the change counts and the changes that need manual review.
    """
    snapshot_row_count = snapshot_accounts(listing, warehouse)
    snapshot = warehouse.replica["account_snapshot"]
    staged = warehouse.mart.stage(
        {
            "accounts_to_drop": accounts.list_drops(snapshot, auditor),
            "accounts_to_create": accounts.list_creations(snapshot, auditor),
        }
    )
    drops = staged["accounts_to_drop"].read()
    creations = staged["accounts_to_create"].read()
    staged |= warehouse.mart.stage(
        {
            "accounts": accounts.apply_changes(snapshot, drops, creations),
            "account_change_counts": accounts.count_changes(
                snapshot, auditor, drops, creations
            ),
            "account_change_problems": accounts.list_problems(drops, creations),
        }
    )
    published = publish_all(staged)
    log.info(
        "issued %(accounts_to_drop)d drops and %(accounts_to_create)d creations; "
        "%(account_change_problems)d of them need attention",
        published,
    )
    return Outcome({"account_snapshot": snapshot_row_count} | published)


def account_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the warehouse's account listing to a typed table and return it."""
    warehouse = Warehouse(spark, output_dir)
    snapshot_accounts(InputFolder(spark, data_dir)["account_listing"], warehouse)
    return warehouse.replica["account_snapshot"]


def account_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run account reconciliation and return every account, labelled as kept, dropped, created or replaced."""
    sources = InputFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    reconcile_accounts(sources["account_listing"], sources["auditor"], warehouse)
    return warehouse.mart["accounts"]

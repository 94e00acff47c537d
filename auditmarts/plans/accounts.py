"""Reconcile warehouse accounts with active users to determine which accounts to drop and create.

The results are tables of changes. Applying them to an identity system is left to its administrators.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditmarts.functions.flags import is_set, word_flag
from auditmarts.functions.text import is_full_match, username_from_email
from auditmarts.operators.checks import check_unique_key
from auditmarts.operators.joins import lookup_join
from auditmarts.sources.inputs import InputFolder

# The comment that marks automatically managed accounts, and the roles granted to them.
MANAGED_TAG = "AUDIT_AUTO"
READER_ROLE = "REPORT_READER"
SECONDARY_ROLES = "ALL"

# The account columns stored in a snapshot, followed by those that arrive as strings and need casting.
SNAPSHOT_COLUMNS = (
    "name",
    "created_on",
    "login_name",
    "display_name",
    "first_name",
    "last_name",
    "email",
    "mins_to_unlock",
    "days_to_expiry",
    "comment",
    "disabled",
    "must_change_password",
    "account_lock",
    "default_warehouse",
    "default_namespace",
    "default_role",
    "default_secondary_roles",
    "ext_authn_enabled",
    "ext_authn_uid",
    "mins_to_bypass_mfa",
    "owner",
    "last_success_login",
    "expires_at_time",
    "locked_until_time",
    "has_password",
    "has_rsa_public_key",
)
_NUMERIC_COLUMNS = ("mins_to_unlock", "days_to_expiry", "mins_to_bypass_mfa")
_BOOLEAN_COLUMNS = (
    "disabled",
    "must_change_password",
    "account_lock",
    "ext_authn_enabled",
    "has_password",
    "has_rsa_public_key",
)


def cast_account_columns(accounts: DataFrame) -> DataFrame:
    """Select the snapshot columns and cast the numeric and boolean ones; unparseable values become null."""
    numeric_casts = {
        name: F.when(
            is_full_match(F.col(name), "-?[0-9]{1,9}"), F.col(name).try_cast("int")
        )
        for name in _NUMERIC_COLUMNS
    }
    boolean_casts = {name: word_flag(F.col(name)) for name in _BOOLEAN_COLUMNS}
    return accounts.select(*SNAPSHOT_COLUMNS).withColumns(numeric_casts | boolean_casts)


def derive_usernames(auditor: DataFrame) -> DataFrame:
    """Derive a username from each user's email; ``collision`` flags names shared by different emails."""
    users = auditor.where(F.col("email").isNotNull()).select(
        F.col("id").alias("user_id"), "email", _user_name()
    )
    name_email_pairs = users.select("user_name", F.lower("email")).distinct()
    return _flag_collisions(users, check_unique_key(name_email_pairs, "user_name"))


def list_drops(
    accounts: DataFrame, auditor: DataFrame, tag: str = MANAGED_TAG
) -> DataFrame:
    """Return managed accounts whose email matches no active user, with the username to drop."""
    orphaned_accounts = _anti_join_on_email(
        _filter_managed_accounts(accounts, tag), _filter_active_users(auditor)
    )
    return orphaned_accounts.select(
        F.col("name").alias("account_name"), "email", _user_name()
    )


def list_creations(
    accounts: DataFrame,
    auditor: DataFrame,
    role: str = READER_ROLE,
    tag: str = MANAGED_TAG,
) -> DataFrame:
    """Return active users whose email matches no account, with the settings for their new account.

    ``collision`` flags a username that already exists or that several new accounts would share.
    """
    new_users = _anti_join_on_email(_filter_active_users(auditor), accounts).select(
        F.col("id").alias("user_id"), F.col("email").alias("login_name"), _user_name()
    )
    settings = {
        "default_role": role,
        "granted_role": role,
        "secondary_roles": SECONDARY_ROLES,
        "comment": tag,
    }
    creations = new_users.select(
        "*",
        F.col("user_name").alias("display_name"),
        *[F.lit(value).alias(name) for name, value in settings.items()]
    )
    all_usernames = new_users.select("user_name").union(accounts.select("name"))
    return _flag_collisions(creations, check_unique_key(all_usernames, "user_name"))


def count_changes(
    accounts: DataFrame,
    auditor: DataFrame,
    drops: DataFrame,
    creations: DataFrame,
    tag: str = MANAGED_TAG,
) -> DataFrame:
    """Return one row each for drops and creations, counting changes, missing usernames and missing emails."""

    def summarise_action(
        action: str, changes: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        is_change = F.col("listed")
        name = F.col("user_name")
        skipped = candidates.where(F.col("email").isNull()).select(
            F.lit(False).alias("listed")
        )
        combined_df = changes.select(name, F.lit(True).alias("listed")).unionByName(
            skipped, allowMissingColumns=True
        )
        return combined_df.agg(
            F.lit(action).alias("action"),
            F.count_if(is_change).alias("changes"),
            F.count_if(is_change & name.isNull()).alias("unnamed"),
            F.count_distinct(name).alias("distinct_names"),
            F.count_if(~is_change).alias("skipped"),
        )

    return summarise_action(
        "drop", drops, _filter_managed_accounts(accounts, tag)
    ).union(summarise_action("create", creations, _filter_active_users(auditor)))


def apply_changes(
    accounts: DataFrame, drops: DataFrame, creations: DataFrame
) -> DataFrame:
    """Return every existing or created account with its ``outcome`` after applying drops, then creations.

    Creations are upserted by name; if several share a name, the one with the highest ``user_id`` is kept.
    """
    details = F.struct("login_name", "display_name", "email", "default_role", "comment")
    name = F.col("user_name").alias("name")
    events = (
        accounts.select("name", details.alias("listed"))
        .unionByName(
            drops.select(name, F.lit(True).alias("dropped")), allowMissingColumns=True
        )
        .unionByName(
            creations.withColumn("email", F.col("login_name")).select(
                name, "user_id", details.alias("created")
            ),
            allowMissingColumns=True,
        )
    )
    merged = (
        events.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(
            F.max("listed").alias("listed"),
            F.bool_or("dropped").alias("dropped"),
            F.max_by("created", "user_id").alias("created"),
        )
    )
    existing = F.col("listed")
    created = F.col("created")
    outcome = (
        F.when(existing.isNull(), "created")
        .when(created.isNotNull(), "replaced")
        .when(F.col("dropped"), "dropped")
        .otherwise("kept")
    )
    return (
        merged.select(
            "name",
            outcome.alias("outcome"),
            F.coalesce(created, existing).alias("details"),
        )
        .where(F.col("details").isNotNull())
        .select("name", "outcome", "details.*")
    )


def list_problems(drops: DataFrame, creations: DataFrame) -> DataFrame:
    """Return the changes that an administrator should review before applying them.

    ``problem`` is 'no_name' if no username can be derived from the email, 'collision' if a creation would
    overwrite another account, and 'renamed' if a drop's username differs from the account's actual name.
    """
    no_name_case = F.when(F.col("user_name").isNull(), "no_name")
    checked_drops = drops.select(
        F.lit("drop").alias("action"),
        "account_name",
        "email",
        "user_name",
        no_name_case.when(F.col("user_name") != F.col("account_name"), "renamed").alias(
            "problem"
        ),
    )
    checked_creations = creations.select(
        F.lit("create").alias("action"),
        "user_id",
        F.col("login_name").alias("email"),
        "user_name",
        no_name_case.when(F.col("collision"), "collision").alias("problem"),
    )
    problems = checked_drops.unionByName(
        checked_creations, allowMissingColumns=True
    ).where(F.col("problem").isNotNull())
    return problems.select(
        "action", "problem", "account_name", "user_id", "email", "user_name"
    )


def _user_name() -> Column:
    return username_from_email(F.col("email")).alias("user_name")


def _filter_managed_accounts(accounts: DataFrame, tag: str) -> DataFrame:
    return accounts.where(F.col("comment") == tag)


def _filter_active_users(auditor: DataFrame) -> DataFrame:
    return auditor.where(is_set(F.col("active")))


def _anti_join_on_email(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    email_key = F.lower("email").alias("address")
    keyed_df = left_df.where(F.col("email").isNotNull()).select("*", email_key)
    return lookup_join(
        keyed_df, right_df.select(email_key).distinct(), "address", "left_anti"
    )


def _flag_collisions(df: DataFrame, duplicate_names: DataFrame) -> DataFrame:
    flags = duplicate_names.select("user_name", F.lit(True).alias("collision"))
    return lookup_join(df, flags, "user_name").fillna({"collision": False})


def usernames_from_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the username for each user's email, flagging collisions between different emails."""
    return derive_usernames(InputFolder(spark, data_dir)["auditor"])


def accounts_to_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the managed accounts whose owner is no longer an active user."""
    sources = InputFolder(spark, data_dir)
    return list_drops(sources["account_listing"], sources["auditor"])


def accounts_to_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active users without an account, with the settings for the account to create."""
    sources = InputFolder(spark, data_dir)
    return list_creations(sources["account_listing"], sources["auditor"])


def account_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the drops and creations that the nightly job issues, and those it must skip."""
    sources = InputFolder(spark, data_dir)
    accounts = sources["account_listing"]
    auditor = sources["auditor"]
    return count_changes(
        accounts,
        auditor,
        list_drops(accounts, auditor),
        list_creations(accounts, auditor),
    )


def account_change_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drops and creations with a missing, colliding or mismatched username."""
    return list_problems(
        accounts_to_drop(spark, data_dir), accounts_to_create(spark, data_dir)
    )

"""Type 2 slowly changing dimension (SCD2) for customer names, emails and addresses.

The history has one row per customer *version*, valid from the date of the load that inserted it
until that of the load that superseded it. Each load is a single upsert, committed with its date.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    col,
    desc,
    inline,
    lit,
    struct,
    when,
)

from storefront.operators.ranking import first_per_key
from storefront.plans import landing
from storefront.sources.scratch import materialize
from storefront.sources.warehouse import Warehouse

CUSTOMER_HISTORY = "customer_history"

TRACKED_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "street_address",
    "postal_code",
    "city",
    "state",
    "country",
)


class OutOfOrderLoadError(ValueError):
    """Raised when a load is older than the last one applied. Nothing is committed."""


def apply_user_snapshot(
    raw_users: DataFrame, as_of: date, warehouse: Warehouse
) -> None:
    """Merge a user snapshot, keeping the row that sorts first by tracked columns for each ID."""
    _merge_scd2(
        raw_users,
        [asc_nulls_last(column) for column in TRACKED_COLUMNS],
        as_of,
        warehouse,
    )


def apply_user_export(records: DataFrame, as_of: date, warehouse: Warehouse) -> None:
    """Merge the accepted user records of a CSV export, keeping the last record for each ID."""
    validated = landing.validate_records(records, ["users"])
    users = landing.cast_accepted_records(validated, "users", "file_path", "record_no")
    _merge_scd2(users, [desc("file_path"), desc("record_no")], as_of, warehouse)


def _merge_scd2(
    users: DataFrame, dedup_order: list[Column], as_of: date, warehouse: Warehouse
) -> None:
    """Insert a version for each new or changed user and close the version it supersedes.

    Reloading the latest date updates that day's versions. A load with an earlier date is skipped
    as a replay if that date was already loaded, and otherwise raises ``OutOfOrderLoadError``.
    """
    history = warehouse.table(CUSTOMER_HISTORY)
    load_date = as_of.isoformat()
    applied_dates = history.progress if history.exists else []
    if applied_dates and load_date < applied_dates[-1]:
        if load_date in applied_dates:
            return
        raise OutOfOrderLoadError(
            f"The customer history has already reached {applied_dates[-1]}"
        )

    changes = first_per_key(users.filter("id IS NOT NULL"), ["id"], dedup_order).select(
        col("id").alias("user_id"),
        lit(as_of).alias("valid_from"),
        lit(None).cast("date").alias("valid_to"),
        *TRACKED_COLUMNS,
    )
    if history.exists:
        incoming = materialize(changes)
        current = history.read_near(incoming).filter("valid_to IS NULL")
        changes = materialize(_build_scd2_changes(incoming, current))
        if load_date in applied_dates and changes.isEmpty():
            return
    history.upsert(
        changes, ["user_id", "valid_from"], progress=sorted({*applied_dates, load_date})
    )


def _build_scd2_changes(incoming: DataFrame, current: DataFrame) -> DataFrame:
    old = col("old")
    new = struct(*incoming.columns)
    joined = incoming.join(
        current.select("user_id", new.alias("old")), "user_id", "left"
    )
    is_unchanged = old.dropFields("user_id", "valid_from", "valid_to").eqNullSafe(
        struct(*TRACKED_COLUMNS)
    )
    closed = old.withField("valid_to", col("valid_from"))
    versions = array(new, when(old["valid_from"] < col("valid_from"), closed))
    return joined.filter(~is_unchanged).select(inline(array_compact(versions)))

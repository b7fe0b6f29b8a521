"""Per-member transaction history, ordered latest first.

A single shared account can own a large fraction of the table, so raw rows are never partitioned by member.
They are first deduplicated into *entries*, one per distinct date, expiry and pair of flags, with a
row count. That step is distributed across all tasks. A member's entries then pass through one window
that can spill to disk; their number is bounded by dates x expiries x flag values, not by the raw row count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.dates import filter_valid_dates, parse_date_column
from lapsewatch.operators.skew import explode_range

# Transactions are ordered by these columns, all descending with nulls last. The plan breaks further ties.
ORDER_COLUMNS = (
    "transaction_date",
    "membership_expire_date",
    "is_cancel",
    "is_auto_renew",
)
PLAN_COLUMNS = ("payment_method_id", "payment_plan_days", "plan_list_price")
LATEST_COLUMNS = (
    *PLAN_COLUMNS,
    "is_auto_renew",
    "transaction_date",
    "membership_expire_date",
    "is_cancel",
)

LATEST_FIRST_WINDOW = "PARTITION BY msno ORDER BY " + ", ".join(
    f"{name} DESC" for name in ORDER_COLUMNS
)
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

# A manual payment counts as a suspension. A row with null or invalid flags may match neither condition.
IS_RENEWAL = "(is_auto_renew <=> 1 AND is_cancel <=> 0)"
IS_SUSPENSION = "(is_auto_renew <=> 0 OR is_cancel <=> 1)"


def parse_transaction_dates(transactions: DataFrame) -> DataFrame:
    """Parse both date columns, dropping rows without a valid transaction date. An invalid expiry becomes null."""
    return parse_date_column(
        filter_valid_dates(transactions, "transaction_date"), "membership_expire_date"
    )


def collapse_tied_transactions(transactions: DataFrame) -> DataFrame:
    """Deduplicate rows by member and sort key, keeping the row count (`copies`) and the maximum `plan`."""
    entries = parse_transaction_dates(transactions).selectExpr(
        "msno",
        *ORDER_COLUMNS,
        "1L AS copies",
        f"struct({', '.join(PLAN_COLUMNS)}) AS plan",
    )
    return merge_entries(entries)


def merge_entries(entries: DataFrame) -> DataFrame:
    """Merge partial entries computed from different subsets of the table."""
    return entries.groupBy("msno", *ORDER_COLUMNS).agg(
        F.sum("copies").alias("copies"), F.max("plan").alias("plan")
    )


def build_member_history(transactions: DataFrame) -> DataFrame:
    """Number each member's dated transactions, latest first, and flag renewals and suspensions."""
    entries = (
        collapse_tied_transactions(transactions)
        .withColumn(
            "last_no",
            F.expr(f"sum(copies) OVER ({LATEST_FIRST_WINDOW} {CUMULATIVE_FRAME})"),
        )
        .withColumn("first_no", F.expr("last_no - copies + 1"))
    )
    return explode_range(entries, "seq_no").selectExpr(
        "msno",
        "seq_no",
        "transaction_date",
        "membership_expire_date",
        "is_auto_renew",
        "is_cancel",
        f"{IS_RENEWAL} AS is_renewal",
        f"{IS_SUSPENSION} AS is_suspension",
    )


def get_latest_transactions(transactions: DataFrame) -> DataFrame:
    """Return each member's latest transaction, even if it is a cancellation. Supports streaming input."""
    return (
        parse_transaction_dates(transactions)
        .groupBy("msno")
        .agg(F.max(F.struct(*ORDER_COLUMNS, *PLAN_COLUMNS)).alias("latest"))
        .select("msno", *(f"latest.{name}" for name in LATEST_COLUMNS))
    )

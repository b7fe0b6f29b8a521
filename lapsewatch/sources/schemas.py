"""Schemas of the four feeds and the interval feature files, with columns in file order."""

from dataclasses import dataclass

# Play counts bucketed by the percentage of the song played; they sum to a log row's total plays.
PLAY_COUNTS = ("num_25", "num_50", "num_75", "num_985", "num_100")
MEASURES = (*PLAY_COUNTS, "num_unique", "total_secs")


@dataclass(frozen=True)
class Feed:
    """A record type that is stored as a history table and delivered as CSV lines."""

    name: str
    table: str
    lines: str
    columns: dict[str, str]

    @property
    def history_schema(self) -> str:
        """The DDL schema of the history table, which stores dates as yyyyMMdd strings."""
        return ", ".join(
            f"{name} {'string' if dtype == 'date' else dtype}"
            for name, dtype in self.columns.items()
        )


MEMBERS = Feed(
    name="members",
    table="members",
    lines="member_lines",
    columns={
        "msno": "string",
        "city": "int",
        "bd": "int",
        "gender": "string",
        "register_via": "int",
    },
)
LABELS = Feed(
    name="labels",
    table="churn_labels",
    lines="label_lines",
    columns={"msno": "string", "is_churn": "int"},
)
TRANSACTIONS = Feed(
    name="transactions",
    table="member_transactions",
    lines="transaction_lines",
    columns={
        "msno": "string",
        "payment_method_id": "int",
        "payment_plan_days": "int",
        "plan_list_price": "int",
        "amount_paid": "string",
        "is_auto_renew": "int",
        "transaction_date": "date",
        "membership_expire_date": "date",
        "is_cancel": "int",
    },
)
LOGS = Feed(
    name="user_logs",
    table="user_logs",
    lines="user_log_lines",
    columns={"msno": "string", "log_date": "date", **dict.fromkeys(MEASURES, "double")},
)
FEEDS = (MEMBERS, LABELS, TRANSACTIONS, LOGS)

LINES_SCHEMA = "file_name string, line_no bigint, line string"

INTERVAL_TYPES = ("renewal", "suspension", "early_renewal")
INTERVAL_COLUMNS = tuple(
    f"{interval}_{stat}"
    for interval in INTERVAL_TYPES
    for stat in ("last", "mean", "sqrt_mean")
)

"""Subscription history and the churn labels and metrics derived from it.

A member churns when a subscription expires and a grace period passes without a new payment.
Operators that window over a member's history first aggregate to one row per member and
transaction day, so the size of a window partition is bounded by the number of calendar days.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.dates import filter_valid_dates, month_index
from lapsewatch.operators.history import parse_transaction_dates

GRACE_DAYS = 30

_OLDEST_FIRST_WINDOW = "PARTITION BY msno ORDER BY transaction_date"


def aggregate_subscription_days(transactions: DataFrame) -> DataFrame:
    """Aggregate to one row per member and transaction day, with the maximum `expire_date` and a `has_payment` flag."""
    return (
        parse_transaction_dates(transactions)
        .groupBy("msno", "transaction_date")
        .agg(
            F.max("membership_expire_date").alias("expire_date"),
            F.expr("bool_or(is_cancel <=> 0) AS has_payment"),
        )
    )


def get_days_with_expiry(transactions: DataFrame) -> DataFrame:
    """Return the subscription days that have a valid expiry date."""
    return aggregate_subscription_days(
        filter_valid_dates(transactions, "membership_expire_date")
    ).drop("has_payment")


def current_subscription(transactions: DataFrame) -> DataFrame:
    """Return each member's latest transaction date, its expiry date, the days between them and the expiry month."""
    return (
        parse_transaction_dates(transactions)
        .groupBy("msno")
        .agg(
            F.max("transaction_date").alias("start_date"),
            _latest_expiry().alias("expire_date"),
        )
        .withColumns(subscription_length_columns("start_date", "expire_date"))
    )


def subscription_length_columns(
    start_column: str, expiry_column: str
) -> dict[str, Column]:
    """Build the `length_days` and `expiry_month` columns of a subscription."""
    return {
        "length_days": F.datediff(expiry_column, start_column),
        "expiry_month": F.month(expiry_column),
    }


def derive_labels(
    transactions: DataFrame, as_of: date, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Label the members who were subscribed on `as_of` by whether they renewed by the end of the grace period.

    Excludes members who had already lapsed, or whose grace period ends after the last transaction date in the data.
    """
    parsed = parse_transaction_dates(transactions)
    cutoff = f"DATE '{as_of.isoformat()}'"
    members = parsed.groupBy("msno").agg(
        _latest_expiry(f"transaction_date <= {cutoff}").alias("expire_date"),
        F.expr(
            f"min(if(transaction_date > {cutoff} AND is_cancel = 0, transaction_date, NULL)) next_payment"
        ),
    )
    deadline = F.date_add("expire_date", grace_days)
    return members.filter(
        F.expr(f"expire_date > {cutoff}") & (deadline <= _max_transaction_date(parsed))
    ).select(
        "msno", "expire_date", _has_churned(grace_days).cast("int").alias("is_churn")
    )


def build_subscription_spells(
    transactions: DataFrame, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Sessionize each member's history into continuous subscription spells, numbered chronologically."""
    previous_expiry = f"lag(expire_date) OVER ({_OLDEST_FIRST_WINDOW})"
    return (
        get_days_with_expiry(transactions)
        .withColumn(
            "opens",
            F.expr(
                f"(datediff(transaction_date, {previous_expiry}) > {grace_days}) IS NOT FALSE"
            ),
        )
        .withColumn(
            "spell_no",
            F.expr(
                f"int(count_if(opens) OVER ({_OLDEST_FIRST_WINDOW} ROWS UNBOUNDED PRECEDING))"
            ),
        )
        .groupBy("msno", "spell_no")
        .agg(
            F.min("transaction_date").alias("start_date"),
            F.max_by("expire_date", "transaction_date").alias("end_date"),
            F.count("*").alias("transaction_days"),
        )
    )


def estimate_spell_survival(
    transactions: DataFrame, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Estimate Kaplan-Meier survival curves of spell duration, separately for first and later spells.

    A spell's end is only confirmed after the grace period, so observation stops `grace_days` before the
    last transaction. Spells still active are right-censored: at risk until then, and never counted as ended.
    """
    observation_end = F.date_sub(
        _max_transaction_date_with_expiry(transactions), grace_days
    )
    duration_counts = (
        build_subscription_spells(transactions, grace_days)
        .select(
            F.expr("spell_no > 1 AS is_comeback"),
            F.greatest(
                F.datediff(F.least("end_date", observation_end), "start_date"), F.lit(0)
            ).alias("days"),
            (F.col("end_date") <= observation_end).alias("has_ended"),
        )
        .groupBy("is_comeback", "days")
        .agg(
            F.expr("count_if(has_ended) AS ended"),
            F.expr("count_if(NOT has_ended) AS censored"),
        )
    )
    duration_window = Window.partitionBy("is_comeback").orderBy("days")
    return duration_counts.withColumn(
        "at_risk",
        F.expr(
            "sum(ended + censored) OVER (PARTITION BY is_comeback ORDER BY days DESC)"
        ),
    ).withColumn(
        "survival", F.product(F.expr("1 - ended / at_risk")).over(duration_window)
    )


def find_churn_events(
    subscription_days: DataFrame, observation_end: Column, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Return the `get_days_with_expiry` rows whose grace period ended by `observation_end` with no new transaction."""
    return (
        subscription_days.selectExpr(
            "msno",
            "transaction_date",
            "expire_date",
            f"date_add(expire_date, {grace_days}) AS churn_date",
            f"lead(transaction_date) OVER ({_OLDEST_FIRST_WINDOW}) AS returned_on",
        )
        .filter(F.col("churn_date") <= observation_end)
        .filter("returned_on IS NULL OR returned_on > churn_date")
    )


def compute_win_back_rates(
    transactions: DataFrame, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """For each churn month, compute the rate of churns followed by another transaction and the mean days to return."""
    return (
        find_churn_events(
            get_days_with_expiry(transactions),
            _max_transaction_date_with_expiry(transactions),
            grace_days,
        )
        .groupBy(F.trunc("churn_date", "month").alias("churn_month"))
        .agg(
            F.count("*").alias("churned"),
            F.count("returned_on").alias("returned"),
            F.expr("count(returned_on) / count(*) AS return_rate"),
            F.expr("avg(datediff(returned_on, churn_date)) AS mean_days_away"),
        )
    )


def compute_monthly_churn_rates(
    transactions: DataFrame, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Compute each month's churn rate among the subscriptions due to expire in it, as of the start of the month."""
    later_days_window = (
        Window.partitionBy("msno")
        .orderBy(F.desc("transaction_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    subscription_days = aggregate_subscription_days(transactions).withColumns(
        {
            "month_start": F.trunc("expire_date", "month"),
            "next_day": F.min("transaction_date").over(later_days_window),
            "next_payment": F.expr("min(if(has_payment, transaction_date, NULL))").over(
                later_days_window
            ),
        }
    )
    return (
        subscription_days.filter(
            "transaction_date < month_start AND (next_day IS NULL OR next_day >= month_start)"
        )
        .filter(
            F.date_add("expire_date", grace_days)
            <= _max_transaction_date(parse_transaction_dates(transactions))
        )
        .groupBy("month_start")
        .agg(
            F.count("*").alias("expiring"),
            F.count_if(_has_churned(grace_days)).alias("churned"),
        )
        .withColumn("churn_rate", F.expr("churned / expiring"))
    )


def compute_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute the fraction of each monthly cohort of new members that is subscribed at each month end.

    A transaction day keeps its member active for an interval of month ends. Each interval contributes +1
    in its first month and -1 after its last, and a running sum over the months gives the active count.
    """
    last_complete_month = (
        month_index(
            F.date_add(_max_transaction_date(parse_transaction_dates(transactions)), 1)
        )
        - 1
    )
    intervals = aggregate_subscription_days(transactions).select(
        month_index(
            F.expr(f"first(transaction_date) OVER ({_OLDEST_FIRST_WINDOW})")
        ).alias("cohort"),
        F.expr(f"int(row_number() OVER ({_OLDEST_FIRST_WINDOW}) = 1) AS joined"),
        month_index("transaction_date").alias("start"),
        month_index(
            F.expr(f"lead(transaction_date) OVER ({_OLDEST_FIRST_WINDOW})")
        ).alias("superseded"),
        month_index(F.date_add("expire_date", 1)).alias("expired"),
    )
    interval_end = "greatest(start, least(superseded, coalesce(expired, start)))"
    monthly_deltas = (
        intervals.selectExpr(
            "cohort",
            f"stack(2, start, 1, joined, {interval_end}, -1, 0) AS (month, change, joined)",
        )
        .groupBy("cohort", "month")
        .agg(F.sum("change").alias("change"), F.sum("joined").alias("joined"))
    )
    cohort_window = Window.partitionBy("cohort").orderBy("month")
    active_counts = monthly_deltas.select(
        "cohort",
        "month",
        F.sum("joined").over(cohort_window).alias("cohort_size"),
        F.sum("change").over(cohort_window).alias("active_count"),
        F.lead("month").over(cohort_window).alias("next_change"),
    ).withColumn("through", F.least(F.expr("next_change - 1"), last_complete_month))
    return active_counts.filter("month <= through").selectExpr(
        "make_date(int(cohort div 12), cohort % 12 + 1, 1) AS cohort_month",
        "explode(sequence(month - cohort, through - cohort)) AS months_since",
        "cohort_size",
        "active_count",
        "active_count / cohort_size AS retention",
    )


def _latest_expiry(condition: str = "true") -> Column:
    """Return the maximum expiry on the latest transaction date among the rows matching `condition`.

    Both dates are packed into one numeric key, since comparing structs would force a sort-based
    aggregation. All epoch days in the years 1 to 9999 lie between -1,000,000 and 3,000,000.
    """
    ordering_key = "unix_date(transaction_date) * 4000000L + coalesce(unix_date(membership_expire_date), -1000000)"
    return F.expr(
        f"max_by(membership_expire_date, if({condition}, {ordering_key}, NULL))"
    )


def _has_churned(grace_days: int) -> Column:
    return F.expr(f"(next_payment <= date_add(expire_date, {grace_days})) IS NOT TRUE")


def _max_transaction_date_with_expiry(transactions: DataFrame) -> Column:
    return _max_transaction_date(
        parse_transaction_dates(
            filter_valid_dates(transactions, "membership_expire_date")
        )
    )


def _max_transaction_date(transactions: DataFrame) -> Column:
    """Return the latest transaction date in the table as a scalar subquery."""
    return transactions.agg(F.max("transaction_date")).scalar()

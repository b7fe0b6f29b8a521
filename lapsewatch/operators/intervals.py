"""List or summarize the gaps in each member's subscription history.

Three interval types are computed by traversing a member's transactions, latest first. Each starts with
the latest transaction date as its *anchor*; a matching row yields a gap and becomes the new anchor.

=============  =======================================  ====================
interval type  matches                                  gap in days
=============  =======================================  ====================
renewal        automatic renewals                       anchor - date
suspension     cancellations and manual payments        anchor - date
early_renewal  renewals that expire after the anchor    expiry - anchor
=============  =======================================  ====================

The first two use window functions. In the third, whether a row matches depends on the previous
matches, so it uses a fold. The fold needs only one element per calendar day: if a day's
longest renewal expires after the anchor, the anchor moves to that day and all its other *running*
renewals (those that expire after their transaction date) match too; otherwise none of them match.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.history import (
    IS_RENEWAL,
    IS_SUSPENSION,
    LATEST_COLUMNS,
    LATEST_FIRST_WINDOW,
    CUMULATIVE_FRAME,
    collapse_tied_transactions,
)
from lapsewatch.operators.skew import explode_range
from lapsewatch.sources.schemas import INTERVAL_COLUMNS, INTERVAL_TYPES

DEVIATION_COLUMNS = tuple(
    f"{interval_type}_{stat}"
    for interval_type in INTERVAL_TYPES
    for stat in ("count", "mean", "std")
)
LAPSE_COLUMNS = (
    "lapse_count",
    "total_lapse_days",
    "mean_lapse_days",
    "last_lapse_days",
)

_EVENT_CONDITIONS = {"renewal": IS_RENEWAL, "suspension": IS_SUSPENSION}
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CHUNK_DAYS = 256


def interval_features(transactions: DataFrame) -> DataFrame:
    """Compute the latest gap, mean gap and square root of the mean per member and interval type; 0 if no gaps."""
    return summarize_history(collapse_tied_transactions(transactions)).select(
        "msno", *INTERVAL_COLUMNS
    )


def compute_interval_deviations(transactions: DataFrame) -> DataFrame:
    """Compute the gap count, mean and population standard deviation per member and interval type."""
    return summarize_history(collapse_tied_transactions(transactions)).select(
        "msno", *DEVIATION_COLUMNS
    )


def compute_lapse_lengths(transactions: DataFrame) -> DataFrame:
    """Compute the count and duration of each member's lapses between an expiry and the next transaction."""
    return summarize_history(collapse_tied_transactions(transactions)).select(
        "msno", *LAPSE_COLUMNS
    )


def summarize_history(entries: DataFrame) -> DataFrame:
    """Return one row per member with the latest transaction and the interval, deviation and lapse columns.

    Requires a single shuffle of the history entries by member. Callers select the columns they
    need, and Spark prunes the unused windows and aggregates.
    """
    totals = _aggregate_by_member(_aggregate_by_day(_steps(entries)))
    stat_exprs = []
    for interval_type in INTERVAL_TYPES:
        count = f"greatest({interval_type}.gaps, 1)"
        total = f"{interval_type}.total"
        sum_squares = f"{interval_type}.squares"
        stat_exprs += [
            f"{interval_type}.gaps AS {interval_type}_count",
            f"coalesce(double({interval_type}.newest), 0D) AS {interval_type}_last",
            f"{total} / {count} AS {interval_type}_mean",
            f"sqrt({total} / {count}) AS {interval_type}_sqrt_mean",
            f"sqrt(greatest({count} * {sum_squares} - {total} * {total}, 0D)) / {count} AS {interval_type}_std",
        ]
    return totals.selectExpr(
        "msno",
        *LATEST_COLUMNS,
        *stat_exprs,
        "lapse_count",
        "total_lapse_days",
        "total_lapse_days / greatest(lapse_count, 1) AS mean_lapse_days",
        "last_lapse_days",
    )


def compute_event_gaps(transactions: DataFrame, interval_type: str) -> DataFrame:
    """List the 'renewal' or 'suspension' gaps, numbered latest first."""
    matched_entries = (
        _steps(collapse_tied_transactions(transactions))
        .withColumn(
            "last_no",
            F.expr(
                f"sum(if({_EVENT_CONDITIONS[interval_type]}, visits, 0)) OVER ({LATEST_FIRST_WINDOW} {CUMULATIVE_FRAME})"
            ),
        )
        .filter(f"{interval_type}_gap IS NOT NULL")
        .withColumn(
            "anchor", F.expr(f"date_add(transaction_date, {interval_type}_gap)")
        )
    )
    return _explode_gaps(matched_entries, "datediff(anchor_date, transaction_date)")


def compute_early_renewal_gaps(transactions: DataFrame) -> DataFrame:
    """List the early-renewal gaps (days remaining on earlier subscriptions), numbered in match order."""
    running_renewals = _steps(collapse_tied_transactions(transactions)).filter(
        "running_days IS NOT NULL"
    )
    longest_first_window = f"PARTITION BY msno, transaction_date ORDER BY running_days DESC {CUMULATIVE_FRAME}"
    matched_entries = (
        running_renewals.join(
            _find_early_renewal_days(running_renewals), ["msno", "transaction_date"]
        )
        .withColumn(
            "last_no", F.expr(f"before + sum(visits) OVER ({longest_first_window})")
        )
        .withColumn(
            "anchor", F.expr("if(last_no - visits = before, anchor, transaction_date)")
        )
    )
    return _explode_gaps(
        matched_entries, "datediff(membership_expire_date, anchor_date)"
    )


def _find_early_renewal_days(running_renewals: DataFrame) -> DataFrame:
    """Return the early-renewal dates, each with its `anchor` and the count of previously matched gaps (`before`).

    Appending to an array copies it, so the result is built in chunks, each seeded with the last
    element of the previous chunk. That keeps the cost linear for a member with very many dates.
    """
    initial_state = "struct(newest_day AS transaction_date, date(NULL) AS anchor, 0L AS before, 0L AS through)"
    last_match = "element_at(chain, -1)"
    merge_lambda = f"""
        (chain, day) -> if(
            day.reach > {last_match}.transaction_date,
            array_append(chain, struct(
                day.transaction_date AS transaction_date,
                {last_match}.transaction_date AS anchor,
                {last_match}.through AS before,
                {last_match}.through + day.renewals AS through)),
            chain)"""
    next_chunk_expr = f"aggregate(slice(days, first, {_CHUNK_DAYS}), slice(element_at(pieces, -1), -1, 1), {merge_lambda})"
    chunks_expr = f"""
        aggregate(
            sequence(1, size(days), {_CHUNK_DAYS}),
            array(array({initial_state})),
            (pieces, first) -> array_append(pieces, {next_chunk_expr}))"""
    return (
        running_renewals.groupBy("msno", "newest_day", "transaction_date")
        .agg(
            F.max("membership_expire_date").alias("reach"),
            F.sum("visits").alias("renewals"),
        )
        .groupBy("msno", "newest_day")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(transaction_date, reach, renewals)), false) AS days"
            )
        )
        .selectExpr("msno", f"explode({chunks_expr}) AS piece")
        .selectExpr("msno", f"inline(slice(piece, 2, {_CHUNK_DAYS}))")
    )


def _explode_gaps(matched_entries: DataFrame, gap_days_expr: str) -> DataFrame:
    """Explode each entry into `visits` rows. Only the first can have an anchor on a different date."""
    return (
        explode_range(
            matched_entries.withColumn("first_no", F.expr("last_no - visits + 1")),
            "gap_no",
        )
        .withColumn(
            "anchor_date", F.expr("if(gap_no = first_no, anchor, transaction_date)")
        )
        .selectExpr(
            "msno",
            "gap_no",
            "anchor_date",
            "transaction_date AS event_date",
            f"{gap_days_expr} AS gap_days",
        )
    )


def _steps(entries: DataFrame) -> DataFrame:
    """Add each entry's position in the member's history, along with its gap and lapse columns.

    `visits` is the entry's row count, excluding the member's latest row, which only sets the initial
    anchor. `renewal_gap`, `suspension_gap` and `lapse` apply to the entry's first row; its duplicates
    follow on the same date.
    """
    ranked_entries = entries.selectExpr(
        "*",
        "plan.*",
        f"row_number() OVER ({LATEST_FIRST_WINDOW}) AS step_no",
        f"max(transaction_date) OVER ({LATEST_FIRST_WINDOW} {CUMULATIVE_FRAME}) AS newest_day",
        f"min(transaction_date) OVER ({LATEST_FIRST_WINDOW} {_PRECEDING_ROWS_FRAME}) AS next_day",
        *(
            f"min(if({condition}, transaction_date, NULL)) OVER ({LATEST_FIRST_WINDOW} {_PRECEDING_ROWS_FRAME}) AS next_{interval_type}"
            for interval_type, condition in _EVENT_CONDITIONS.items()
        ),
    ).withColumn("visits", F.expr("copies - int(step_no = 1)"))
    return ranked_entries.selectExpr(
        "*",
        *(
            f"if({condition} AND visits > 0, datediff(coalesce(next_{interval_type}, newest_day), transaction_date), NULL)"
            f" AS {interval_type}_gap"
            for interval_type, condition in _EVENT_CONDITIONS.items()
        ),
        f"if({IS_RENEWAL} AND visits > 0 AND membership_expire_date > transaction_date,"
        " datediff(membership_expire_date, transaction_date), NULL) AS running_days",
        "greatest(datediff(next_day, membership_expire_date), 0) AS lapse",
        "if(copies > 1, greatest(datediff(transaction_date, membership_expire_date), 0), 0) AS repeat_lapse",
    )


def _aggregate_by_day(ranked_entries: DataFrame) -> DataFrame:
    """Aggregate the output of `_steps` to one row of scalar values per member and day.

    Only a day's first renewal or suspension gap can be positive, so the maximum equals the sum.
    """
    agg_exprs = [
        f"max(if(step_no = 1, {name}, NULL)) AS latest_{name}"
        for name in LATEST_COLUMNS
    ]
    for interval_type in _EVENT_CONDITIONS:
        agg_exprs += [
            f"sum(if({interval_type}_gap IS NULL, 0, visits)) AS {interval_type}_gaps",
            f"max({interval_type}_gap) AS {interval_type}_gap",
        ]
    agg_exprs += [
        "max(running_days) AS longest",
        "sum(if(running_days IS NULL, 0, visits)) AS running",
        "sum(visits * double(running_days)) AS running_total",
        "sum(visits * pow(running_days, 2)) AS running_squares",
        "sum(int(lapse > 0) + (copies - 1) * int(repeat_lapse > 0)) AS lapse_count",
        "sum(lapse + (copies - 1) * repeat_lapse) AS lapse_days",
        "max_by(greatest(lapse, repeat_lapse), if(lapse + repeat_lapse > 0, -step_no, NULL)) AS newest_lapse",
    ]
    return ranked_entries.groupBy("msno", "transaction_date").agg(
        *map(F.expr, agg_exprs)
    )


def _aggregate_by_member(daily_stats: DataFrame) -> DataFrame:
    """Aggregate daily stats to one row per member, with a (gaps, total, squares, newest) struct per interval type."""
    agg_exprs = [f"max(latest_{name}) AS {name}" for name in LATEST_COLUMNS]
    agg_exprs += [f"""struct(
                sum({interval_type}_gaps) AS gaps,
                coalesce(sum(double({interval_type}_gap)), 0D) AS total,
                coalesce(sum(pow({interval_type}_gap, 2)), 0D) AS squares,
                max_by({interval_type}_gap, if({interval_type}_gaps > 0, day, NULL)) AS newest
            ) AS {interval_type}""" for interval_type in _EVENT_CONDITIONS]
    agg_exprs += [
        """sort_array(collect_list(if(running > 0, struct(
               day,
               date_add(day, longest) AS reach,
               running,
               running_total - longest AS others_total,
               running_squares - pow(longest, 2) AS others_squares), NULL)), false) AS running_days""",
        "sum(lapse_count) AS lapse_count",
        "sum(lapse_days) AS total_lapse_days",
        "coalesce(max_by(newest_lapse, if(lapse_count > 0, day, NULL)), 0) AS last_lapse_days",
    ]
    early_renewal_expr = """
        aggregate(
            running_days,
            struct(transaction_date AS anchor, 0L AS gaps, 0D AS total, 0D AS squares, int(NULL) AS newest),
            (walk, next) -> if(
                next.reach > walk.anchor,
                struct(
                    next.day AS anchor,
                    walk.gaps + next.running AS gaps,
                    walk.total + datediff(next.reach, walk.anchor) + next.others_total AS total,
                    walk.squares + pow(datediff(next.reach, walk.anchor), 2) + next.others_squares AS squares,
                    coalesce(walk.newest, datediff(next.reach, walk.anchor)) AS newest),
                walk))"""
    return (
        daily_stats.withColumnRenamed("transaction_date", "day")
        .groupBy("msno")
        .agg(*map(F.expr, agg_exprs))
        .withColumn("early_renewal", F.expr(early_renewal_expr))
    )

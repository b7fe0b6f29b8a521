"""Listening features over a lookback window that ends on each member's last log date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.dates import filter_valid_dates
from lapsewatch.functions.numbers import finite_or_null
from lapsewatch.operators.skew import SLICE_ROWS, skew_join_by_member, with_salt
from lapsewatch.operators.usage import compute_member_activity
from lapsewatch.sources.schemas import MEASURES, PLAY_COUNTS
from lapsewatch.sources.scratch import materialize

LOOKBACK_DAYS = 60

STAT_COLUMNS = tuple(
    f"{measure}_{stat}" for measure in MEASURES for stat in ("mean", "std")
)
TREND_COLUMNS = tuple(f"{measure}_trend" for measure in MEASURES)
_SHARE_SOURCE_COLUMNS = {
    name.replace("num_", "share_"): name for name in (*PLAY_COUNTS, "num_unique")
}
SHARE_COLUMNS = tuple(
    f"{name}_{stat}" for name in _SHARE_SOURCE_COLUMNS for stat in ("mean", "std")
)


def filter_to_lookback_window(
    logs: DataFrame, days: int = LOOKBACK_DAYS, activity: DataFrame | None = None
) -> DataFrame:
    """Keep log rows less than `days` before the member's last log date, adding the offset as `days_back`.

    A window partitioned by member would sort a shared account's logs in one task. Instead, last log dates are
    joined from `activity`, the materialized output of `compute_member_activity`, computed here if not provided.
    """
    if activity is None:
        activity = materialize(compute_member_activity(logs).drop("total_secs"))
    members = activity.selectExpr("msno", "last_log_date", "log_count AS fact_rows")
    return (
        skew_join_by_member(filter_valid_dates(logs, "log_date"), members)
        .selectExpr(
            "msno",
            "log_date",
            "datediff(last_log_date, log_date) AS days_back",
            *MEASURES,
        )
        .filter(f"days_back < {days}")
    )


def summarize_lookback(
    logs: DataFrame, days: int = LOOKBACK_DAYS, activity: DataFrame | None = None
) -> DataFrame:
    """Compute `window_rows`, each measure's mean, stddev and trend, `used_rows` and SHARE_COLUMNS per member.

    Spark prunes any columns that the caller does not select.
    """
    total_plays = f"({' + '.join(PLAY_COUNTS)})"
    has_valid_counts = " AND ".join(
        [
            f"{total_plays} > 0",
            *(f"{name} >= 0" for name in _SHARE_SOURCE_COLUMNS.values()),
        ]
    )
    shares = {
        share: F.expr(f"if(is_sound, {name} / {total_plays}, NULL)")
        for share, name in _SHARE_SOURCE_COLUMNS.items()
    }
    agg_exprs = [
        F.count("*").alias("window_rows"),
        F.count_if("is_sound").alias("used_rows"),
    ]
    agg_exprs += [
        stat for name in (*MEASURES, *shares) for stat in _mean_and_stddev(name)
    ]
    recent_logs = _nullify_non_finite_measures(
        filter_to_lookback_window(logs, days, activity)
    ).withColumn("is_sound", F.expr(has_valid_counts))
    return (
        recent_logs.withColumns(shares)
        .groupBy("msno")
        .agg(*agg_exprs, *map(_trend_slope, MEASURES))
    )


def compute_lookback_stats(logs: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Compute the mean and population standard deviation of each measure's finite values in the window."""
    return summarize_lookback(logs, days).select("msno", "window_rows", *STAT_COLUMNS)


def compute_lookback_trends(logs: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Compute each measure's least-squares slope in units per day; 0 with fewer than two distinct dates."""
    return summarize_lookback(logs, days).select("msno", *TREND_COLUMNS)


def compute_lookback_shares(logs: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Compute the mean and stddev of each completion level's share of a row's plays, over rows with valid counts."""
    return (
        summarize_lookback(logs, days)
        .filter("used_rows > 0")
        .select("msno", "used_rows", *SHARE_COLUMNS)
    )


def compute_daily_moments(
    logs: DataFrame, days: int | None = None, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Compute the row count and each measure's count, mean and population variance per member and day.

    Moments from different subsets of the logs can be unioned, so they serve as the streaming window's state.
    A high-volume member's day is split into partial aggregates, one per salt bucket. If `days` is set, dates at
    least that far before their bucket's last date are dropped, as no window of that length includes them.

    Most members have one row per day, and its moments are several times as wide as the row. The raw rows are
    therefore shuffled first, then filtered and aggregated within each partition.
    """
    moments = [
        F.expr(f"{agg_func}({measure}) AS {measure}_{agg_func}")
        for measure in MEASURES
        for agg_func in ("count", "avg", "var_pop")
    ]
    salted_logs = _nullify_non_finite_measures(
        filter_valid_dates(with_salt(logs, slice_rows), "log_date")
    ).repartition("msno", "slice")
    if days is not None:
        salted_logs = _filter_recent_days(salted_logs, days, "msno", "slice")
    return (
        salted_logs.groupBy("msno", "slice", "log_date")
        .agg(F.count("*").alias("log_rows"), *moments)
        .drop("slice")
    )


def recent_moments(moments: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Keep the daily moments within each member's lookback window."""
    return _filter_recent_days(moments, days, "msno")


def compute_stats_from_moments(
    moments: DataFrame, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute the same result as `compute_lookback_stats` from daily moments.

    Total variance is within-day plus between-day variance. Daily means are shifted by the member's
    first one, since squaring raw means would cause catastrophic cancellation when the variance is small.
    """
    origins = {
        f"{measure}_origin": F.expr(
            f"first({measure}_avg, true) OVER (PARTITION BY msno)"
        )
        for measure in MEASURES
    }
    agg_exprs = ["sum(log_rows) AS window_rows"]
    for measure in MEASURES:
        count = f"{measure}_count"
        offset = f"({measure}_avg - {measure}_origin)"
        mean_offset = f"try_divide(sum({count} * {offset}), sum({count}))"
        mean_square = f"try_divide(sum({count} * ({measure}_var_pop + {offset} * {offset})), sum({count}))"
        agg_exprs += [
            f"max({measure}_origin) + {mean_offset} AS {measure}_mean",
            f"sqrt(abs({mean_square} - pow({mean_offset}, 2))) AS {measure}_std",
        ]
    return (
        recent_moments(moments, days)
        .withColumns(origins)
        .groupBy("msno")
        .agg(*map(F.expr, agg_exprs))
    )


def _filter_recent_days(df: DataFrame, days: int, *partition_columns: str) -> DataFrame:
    return (
        df.withColumn(
            "last_day",
            F.expr(f"max(log_date) OVER (PARTITION BY {', '.join(partition_columns)})"),
        )
        .filter(f"datediff(last_day, log_date) < {days}")
        .drop("last_day")
    )


def _nullify_non_finite_measures(df: DataFrame) -> DataFrame:
    return df.withColumns({measure: finite_or_null(measure) for measure in MEASURES})


def _mean_and_stddev(name: str) -> tuple[Column, Column]:
    return F.expr(f"avg({name}) AS {name}_mean"), F.expr(
        f"stddev_pop({name}) AS {name}_std"
    )


def _trend_slope(name: str) -> Column:
    # Points on two distinct dates have a sum of squares of at least 1/2; anything less is floating-point error.
    regr_args = f"{name}, -days_back"
    return F.expr(
        f"if(regr_sxx({regr_args}) > 0.25, regr_sxy({regr_args}) / regr_sxx({regr_args}), 0D) AS {name}_trend"
    )

"""Approximate aggregations over the largest inputs. Tasks shuffle fixed-size sketches instead of rows."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.dates import filter_valid_dates, parse_date_column
from lapsewatch.functions.numbers import finite_or_null
from lapsewatch.operators.frames import aggregate_rows, union_all
from lapsewatch.operators.lookback import LOOKBACK_DAYS
from lapsewatch.sources.schemas import LABELS, LOGS, MEASURES, MEMBERS, TRANSACTIONS

# HyperLogLog with 2^14 registers has a relative standard error of 0.8%.
HLL_BITS = 14

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# A KLL sketch of this size has a rank error below 0.04 percentage points, with 99% confidence.
KLL_K = 8_192

HEAVY_HITTER_THRESHOLD = 0.001

# Per-partition sketches are first merged into this many groups, so no single task has to merge them all.
MERGE_GROUPS = 512


def estimate_distinct_counts(
    labels: DataFrame, members: DataFrame, transactions: DataFrame, logs: DataFrame
) -> DataFrame:
    """Estimate the number of distinct members, member-days and category codes in each input."""
    return union_all(
        [
            _count_distinct(
                MEMBERS.table, members, city=["city"], register_via=["register_via"]
            ),
            _count_distinct(LABELS.table, labels),
            _count_distinct(
                TRANSACTIONS.table,
                parse_date_column(transactions, "transaction_date"),
                payment_method_id=["payment_method_id"],
                member_day=["msno", "transaction_date"],
            ),
            _count_distinct(
                LOGS.table,
                parse_date_column(logs, "log_date"),
                member_day=["msno", "log_date"],
            ),
        ]
    )


def estimate_usage_quantiles(logs: DataFrame) -> DataFrame:
    """Return approximate percentiles and the exact count of each measure's finite values."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in PERCENTILES)
    partial_aggs = [
        F.struct(
            F.count(name).alias("size"),
            F.kll_sketch_agg_double(name, KLL_K).alias("sketch"),
        ).alias(name)
        for name in MEASURES
    ]
    final_aggs = [
        {
            "measure": f"'{name}'",
            "value_count": f"coalesce(sum({name}.size), 0)",
            "sketch": f"kll_merge_agg_double({name}.sketch, {KLL_K})",
        }
        for name in MEASURES
    ]
    values = logs.select(
        _merge_group().alias("merge_group"),
        *(finite_or_null(name).alias(name) for name in MEASURES),
    )
    estimates = F.expr(
        f"if(value_count > 0, kll_sketch_get_quantile_double(sketch, array({fractions})), NULL)"
    )
    return (
        aggregate_rows(values.groupBy("merge_group").agg(*partial_aggs), final_aggs)
        .withColumn("estimates", estimates)
        .selectExpr("*", f"posexplode(array{PERCENTILES}) AS (position, percentile)")
        .selectExpr(
            "measure", "percentile", "value_count", "estimates[position] AS estimate"
        )
    )


def estimate_active_listeners(logs: DataFrame) -> DataFrame:
    """Return each day's log row count and its approximate daily and trailing 60-day distinct listeners.

    The logs are scanned once to build a sketch per day. Each sketch is then merged into every window containing its day.
    """
    daily_sketches = (
        filter_valid_dates(logs, "log_date")
        .select("log_date", F.xxhash64("msno").alias("listener"))
        .withColumn("merge_group", _merge_group())
        .groupBy("log_date", "merge_group")
        .agg(
            F.count("*").alias("log_rows"),
            F.hll_sketch_agg("listener", HLL_BITS).alias("listeners"),
        )
        .groupBy("log_date")
        .agg(
            F.sum("log_rows").alias("log_rows"),
            F.hll_union_agg("listeners").alias("listeners"),
        )
    )
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {LOOKBACK_DAYS - 1})) AS age"
        )
        .groupBy(F.expr("date_add(log_date, age) AS log_date"))
        .agg(
            F.expr("max(if(age = 0, log_rows, NULL)) AS log_rows"),
            F.expr(
                "max(if(age = 0, hll_sketch_estimate(listeners), NULL)) AS daily_listeners"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(listeners)) AS listeners_60d"),
        )
        .filter("log_rows IS NOT NULL")
    )


def find_heavy_listeners(
    logs: DataFrame, min_share: float = HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Return the members that account for at least `min_share` of all log rows.

    A frequent-items sketch yields at most 2 / min_share candidates, with no false negatives. A second
    pass counts each candidate and puts all other members in one group, to avoid shuffling every member id.
    """
    max_candidates = math.ceil(2 / min_share)
    # With this many counters, the frequency error is below a third of `min_share`.
    max_items_tracked = 5 * max_candidates
    candidates = (
        logs.select("msno", _merge_group().alias("merge_group"))
        .groupBy("merge_group")
        .agg(F.expr(f"approx_top_k_accumulate(msno, {max_items_tracked}) AS sketch"))
        # Combining zero sketches fails, so group by a constant: empty input then produces no groups.
        .groupBy(F.lit(True))
        .agg(F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"))
        .selectExpr(
            f"explode(approx_top_k_estimate(sketch, {max_candidates}).item) AS candidate"
        )
    )
    return (
        logs.join(F.broadcast(candidates), F.expr("msno = candidate"), "left")
        .groupBy("candidate")
        .agg(F.count("*").alias("row_estimate"))
        .selectExpr(
            "collect_list(struct(candidate AS msno, row_estimate)) counts",
            "sum(row_estimate) total_rows",
        )
        .selectExpr("inline(counts)", "total_rows")
        .filter(f"msno IS NOT NULL AND row_estimate / total_rows >= {min_share}D")
    )


def _count_distinct(
    table_name: str, df: DataFrame, **other_subjects: list[str]
) -> DataFrame:
    columns_by_subject = {"msno": ["msno"], **other_subjects}
    hash_exprs = [
        f"if({' OR '.join(f'{name} IS NULL' for name in columns)}, NULL, xxhash64({', '.join(columns)})) {subject}"
        for subject, columns in columns_by_subject.items()
    ]
    final_aggs = [
        {
            "table_name": f"'{table_name}'",
            "subject": f"'{subject}'",
            "value_rows": f"coalesce(sum({subject}.size), 0)",
            "distinct_estimate": f"hll_sketch_estimate(hll_union_agg({subject}.sketch))",
        }
        for subject in columns_by_subject
    ]
    partial_aggs = [
        F.expr(
            f"struct(count({subject}) AS size, hll_sketch_agg({subject}, {HLL_BITS}) AS sketch) AS {subject}"
        )
        for subject in columns_by_subject
    ]
    grouped = (
        df.selectExpr(*hash_exprs)
        .withColumn("merge_group", _merge_group())
        .groupBy("merge_group")
    )
    return aggregate_rows(grouped.agg(*partial_aggs), final_aggs)


def _merge_group() -> Column:
    return F.spark_partition_id() % MERGE_GROUPS

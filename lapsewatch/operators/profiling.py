"""Exact profiling of the inputs: summary statistics, data quality checks and join attrition."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.dates import filter_valid_dates, is_string_column, real_day
from lapsewatch.functions.encoding import CHANNELS, CITY_COUNT, PAYMENT_METHOD_COUNT
from lapsewatch.functions.numbers import finite_or_null
from lapsewatch.operators.features import filter_known_labels
from lapsewatch.operators.frames import aggregate_rows, union_all
from lapsewatch.sources.schemas import LABELS, LOGS, MEASURES, MEMBERS, TRANSACTIONS

# A reported age outside these bounds is a placeholder or a data entry error.
HAS_VALID_AGE = "bd BETWEEN 3 AND 120"
GENDERS = ("male", "female")

SEGMENT_COLUMNS = (
    "city",
    "register_via",
    "payment_method_id",
    "payment_plan_days",
    "is_auto_renew",
    "is_cancel",
    "transaction_month",
)
JOIN_STAGES = ("labelled", "with_profile", "with_transactions", "with_logs")


def build_profile_report(
    labels: DataFrame, members: DataFrame, transactions: DataFrame, logs: DataFrame
) -> DataFrame:
    """Compute fourteen metrics as (metric, value) rows in a single pass over each input."""
    member_metrics = {
        "member_rows": "count(*)",
        "valid_age": f"count_if({HAS_VALID_AGE})",
        "invalid_age": f"count(*) - count_if({HAS_VALID_AGE})",
        **{gender: f"count_if(gender = '{gender}')" for gender in GENDERS},
        "unknown_gender": f"count(*) - count_if(gender IN {GENDERS})",
        **{
            f"{gender}_mean_age": f"avg(if(gender = '{gender}' AND {HAS_VALID_AGE}, bd, NULL))"
            for gender in GENDERS
        },
        "distinct_cities": "count(DISTINCT city)",
        "distinct_channels": "count(DISTINCT register_via)",
    }
    transaction_metrics = {
        "transaction_rows": "count(*)",
        "distinct_payment_methods": "count(DISTINCT payment_method_id)",
    }
    return union_all(
        aggregate_rows(
            df,
            (
                {"metric": f"'{name}'", "value": f"double({expr})"}
                for name, expr in metrics.items()
            ),
        )
        for df, metrics in (
            (labels, {"label_rows": "count(*)"}),
            (members, member_metrics),
            (transactions, transaction_metrics),
            (logs, {"log_rows": "count(*)"}),
        )
    )


def category_domains(members: DataFrame, transactions: DataFrame) -> DataFrame:
    """List each city, sign-up channel and payment method in use, with its row count and its column's cardinality."""
    codes = union_all(
        df.unpivot([], columns, "column_name", "code")
        for df, columns in (
            (members, ["city", "register_via"]),
            (transactions, ["payment_method_id"]),
        )
    )
    counts = (
        codes.filter("code IS NOT NULL")
        .groupBy("column_name", "code")
        .agg(F.count("*").alias("row_count"))
    )
    # Referencing `row_count` here too lets both sides of the join share one scan.
    cardinalities = counts.groupBy("column_name").agg(
        F.expr("count_if(row_count > 0) AS distinct_count")
    )
    return counts.join(cardinalities, "column_name")


def validate_inputs(
    labels: DataFrame, members: DataFrame, transactions: DataFrame, logs: DataFrame
) -> DataFrame:
    """Count total, null and invalid rows for each input column that feeds a feature."""
    member_rules = {
        "city": F.expr(f"city BETWEEN 1 AND {CITY_COUNT}"),
        "bd": F.expr(HAS_VALID_AGE),
        "gender": F.expr(f"gender IN {GENDERS}"),
        "register_via": F.expr(f"register_via IN {CHANNELS}"),
    }
    transaction_rules = {
        "payment_method_id": F.expr(
            f"payment_method_id BETWEEN 1 AND {PAYMENT_METHOD_COUNT}"
        ),
        "payment_plan_days": F.expr("payment_plan_days >= 0"),
        "plan_list_price": F.expr("plan_list_price >= 0"),
        "is_auto_renew": F.expr("is_auto_renew IN (0, 1)"),
        "is_cancel": F.expr("is_cancel IN (0, 1)"),
        "transaction_date": _is_valid_date(transactions, "transaction_date"),
        "membership_expire_date": _is_valid_date(
            transactions, "membership_expire_date"
        ),
    }
    log_rules = {
        "log_date": _is_valid_date(logs, "log_date"),
        **{measure: finite_or_null(measure) >= 0 for measure in MEASURES},
    }
    reports = [_check_columns(MEMBERS.table, members, member_rules)]
    for table_name, df, rules in (
        (LABELS.table, labels, {"is_churn": F.expr("is_churn IN (0, 1)")}),
        (TRANSACTIONS.table, transactions, transaction_rules),
        (LOGS.table, logs, log_rules),
    ):
        reports += [
            _check_member_references(table_name, df, members),
            _check_columns(table_name, df, rules),
        ]
    return union_all(reports)


def compute_join_attrition(
    labels: DataFrame, members: DataFrame, transactions: DataFrame, logs: DataFrame
) -> DataFrame:
    """Count the labelled members of each class that remain after each join that builds the feature table.

    Instead of joining, each input sets one bit in a per-member bitmask, and a member reaches stage n
    if the first n bits are set. This requires a single shuffle.
    """
    presence_dfs = [
        filter_known_labels(labels).selectExpr("msno", "1 AS input", "is_churn")
    ]
    for bit, df in (
        (2, members),
        (4, filter_valid_dates(transactions, "transaction_date")),
        (8, logs),
    ):
        presence_dfs.append(
            df.selectExpr("msno", f"{bit} AS input", "int(NULL) AS is_churn")
        )
    member_masks = (
        union_all(presence_dfs)
        .groupBy("msno")
        .agg(F.expr("bit_or(input) inputs"), F.expr("max(is_churn) is_churn"))
    )

    def reaches_stage(stage_no: int) -> str:
        required_mask = (1 << max(stage_no, 1)) - 1
        return f"(inputs & {required_mask}) = {required_mask}"

    row_specs = [
        {
            "stage_no": str(stage_no),
            "stage": f"'{stage}'",
            "member_count": f"count_if({reaches_stage(stage_no)})",
            "churned": f"count_if({reaches_stage(stage_no)} AND is_churn = 1)",
            "retained": f"count_if({reaches_stage(stage_no)} AND is_churn = 0)",
            "lost": f"count_if({reaches_stage(stage_no - 1)} AND NOT {reaches_stage(stage_no)})",
        }
        for stage_no, stage in enumerate(JOIN_STAGES, start=1)
    ]
    return aggregate_rows(member_masks, row_specs).withColumn(
        "churn_rate", F.try_divide("churned", "member_count")
    )


def compute_churn_by_demographics(labels: DataFrame, members: DataFrame) -> DataFrame:
    """Compute member count, mean age and churn rate by gender and age decade. Invalid ages get a null decade."""
    return (
        members.join(filter_known_labels(labels), "msno", "left")
        .selectExpr(
            f"if(gender IN {GENDERS}, gender, 'unknown') AS gender",
            f"if({HAS_VALID_AGE}, bd, NULL) AS age",
            "is_churn",
        )
        .groupBy("gender", F.expr("age - age % 10 AS age_decade"))
        .agg(
            F.count("*").alias("member_count"),
            F.avg("age").alias("mean_age"),
            F.count("is_churn").alias("labelled"),
            F.expr("count_if(is_churn = 1) AS churned"),
            F.avg("is_churn").alias("churn_rate"),
        )
    )


def compute_churn_by_segment(
    features: DataFrame, columns: Iterable[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Compute the churn rate and its lift over the overall rate for every value of each categorical feature."""
    segments = (
        features.unpivot("is_churn", list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("member_count"), F.sum("is_churn").alias("churned"))
    )
    overall_rates = segments.groupBy("column_name").agg(
        F.expr("sum(churned) / sum(member_count) AS overall_rate")
    )
    return segments.join(overall_rates, "column_name").selectExpr(
        "column_name",
        "coalesce(string(value), 'missing') AS segment",
        "member_count",
        "churned",
        "churned / member_count AS churn_rate",
        "try_divide(churned / member_count, overall_rate) AS lift",
    )


def _is_valid_date(df: DataFrame, column_name: str) -> Column:
    return (
        real_day(column_name).isNotNull()
        if is_string_column(df, column_name)
        else F.lit(True)
    )


def _check_columns(
    table_name: str, df: DataFrame, rules: dict[str, Column]
) -> DataFrame:
    checks = [
        {
            "table_name": f"'{table_name}'",
            "column_name": f"'{name}'",
            "total_rows": "count(*)",
            "null_rows": f"count(*) - count({name})",
            "invalid_rows": f"count_if({name} IS NOT NULL AND {name}_is_valid IS NOT TRUE)",
        }
        for name in rules
    ]
    return aggregate_rows(
        df.withColumns({f"{name}_is_valid": rule for name, rule in rules.items()}),
        checks,
    )


def _check_member_references(
    table_name: str, df: DataFrame, members: DataFrame
) -> DataFrame:
    return (
        df.groupBy("msno")
        .agg(F.count("*").alias("row_count"))
        .join(members.selectExpr("msno", "true AS known"), "msno", "left")
        .selectExpr(
            f"'{table_name}' AS table_name",
            "'msno' AS column_name",
            "coalesce(sum(row_count), 0) AS total_rows",
            "coalesce(sum(row_count) FILTER (WHERE msno IS NULL), 0) AS null_rows",
            "coalesce(sum(row_count) FILTER (WHERE msno IS NOT NULL AND known IS NULL), 0) AS invalid_rows",
        )
    )

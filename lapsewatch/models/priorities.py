"""Prioritize members for a retention campaign using their churn probabilities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.models.linear import LinearModel
from lapsewatch.operators.features import FEATURE_COLUMNS
from lapsewatch.operators.slots import get_slot_indices, with_slots, with_vector
from lapsewatch.sources.scratch import materialize

PRIORITY_SCHEMA = (
    "msno string, expire_date date, churn_probability double, price int, expected_loss double, priority bigint,"
    " cumulative_loss double, reason string, reason_log_odds double"
)


def rank_by_expected_loss(model: LinearModel, members_df: DataFrame) -> DataFrame:
    """Rank members by expected lost renewal revenue and report the feature contributing most to each one's risk.

    Ranks are computed within range partitions and offset by the totals of the preceding partitions,
    which avoids a single-partition sort.
    """
    contributions_sql = ", ".join(
        f"struct({' + '.join(f'terms[{slot}]' for slot in get_slot_indices(name))} + 0D AS log_odds,"
        f" {-index} AS earliness, '{name}' AS name)"
        for index, name in enumerate(FEATURE_COLUMNS)
    )
    terms_df = with_slots(members_df).withColumn("terms", model.terms(F.col("slots")))
    features_df = with_vector(terms_df).selectExpr(
        "msno",
        "expire_date",
        "greatest(plan_list_price, 0) AS price",
        f"greatest({contributions_sql}) AS top",
        "features",
    )
    losses_df = materialize(
        model.score(features_df).withColumn("expected_loss", F.expr("score * price"))
    )

    sort_cols = [F.desc("expected_loss"), F.asc("msno")]
    # Range boundaries are sampled, so materialize to ensure both passes see the same partitions.
    partitioned_df = materialize(
        losses_df.repartitionByRange(*sort_cols).withColumn(
            "block", F.spark_partition_id()
        )
    )
    preceding = "OVER (ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    offsets_df = (
        partitioned_df.groupBy("block")
        .agg(F.count("*").alias("members"), F.sum("expected_loss").alias("loss"))
        .selectExpr(
            "block",
            f"sum(members) {preceding} AS members_before",
            f"sum(loss) {preceding} AS loss_before",
        )
        .fillna(0)
    )
    window = Window.partitionBy("block").orderBy(*sort_cols)
    return (
        partitioned_df.withColumns(
            {
                "place": F.row_number().over(window),
                "loss": F.sum("expected_loss").over(window),
            }
        )
        .join(F.broadcast(offsets_df), "block")
        .selectExpr(
            "msno",
            "expire_date",
            "score AS churn_probability",
            "price",
            "expected_loss",
            "members_before + place AS priority",
            "loss_before + loss AS cumulative_loss",
            "top.name AS reason",
            "top.log_odds AS reason_log_odds",
        )
    )

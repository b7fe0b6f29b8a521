"""Jobs that incrementally update stored tables from a delivery of CSV files.

`output_dir` holds the stored tables. The first run bootstraps them from the source's history; later
runs need only the delivery. All of these jobs can share one directory and are safe to rerun.
Files may arrive in any order. Reusing a known file name with different content raises InvalidInputError.
"""

from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.concurrency import run_concurrently
from lapsewatch.functions.draws import DEFAULT_SEED
from lapsewatch.models.classifiers import ChurnModel, fit_decision_tree
from lapsewatch.models.sample import Sample
from lapsewatch.operators import features
from lapsewatch.operators.frames import union_all
from lapsewatch.operators.merges import POSITION_COLUMNS, classify_changes
from lapsewatch.operators.sampling import with_split
from lapsewatch.operators.skew import prefilter_by_members
from lapsewatch.operators.slots import with_slots
from lapsewatch.plans.warehouse import Warehouse
from lapsewatch.sources.csv_lines import get_accepted_rows, rejected_lines
from lapsewatch.sources.inputs import STORED_FEATURES, Source
from lapsewatch.sources.landing import quarantine_rejected_lines
from lapsewatch.sources.schemas import (
    FEEDS,
    INTERVAL_COLUMNS,
    LABELS,
    LOGS,
    MEMBERS,
    TRANSACTIONS,
)
from lapsewatch.sources.scratch import cached
from lapsewatch.sources.store import StoredTable


def upsert_members(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered profiles into the members table, keeping the last delivered record per member.

    Returns the merged table, with each row's `change` in this run.
    """
    warehouse = Warehouse(spark, source, output_dir)
    existing, incoming = run_concurrently(
        spark, [lambda: warehouse.members.read(), partial(warehouse.delivered, MEMBERS)]
    )
    warehouse.merge_members(incoming)
    return classify_changes(
        existing.drop(*POSITION_COLUMNS),
        warehouse.members.read().drop(*POSITION_COLUMNS),
    )


def merge_transactions(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Merge a delivery into the stored transactions, accepting late-arriving rows and skipping duplicates.

    Returns the merged table, with `is_new` set on the rows that this run inserted.
    """
    warehouse = Warehouse(spark, source, output_dir)
    existing, incoming = run_concurrently(
        spark,
        [
            lambda: warehouse.transactions.read(),
            partial(warehouse.delivered, TRANSACTIONS),
        ],
    )
    added = warehouse.merge_transactions(incoming)
    return existing.withColumn("is_new", F.lit(False)).unionByName(
        added.withColumn("is_new", F.lit(True))
    )


def merge_usage_totals(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Add a delivery to each member's stored listening totals, counting each file only once.

    Returns the totals, with the number of log rows added by this run in `added_rows`.
    """
    warehouse = Warehouse(spark, source, output_dir)
    totals, incoming = run_concurrently(
        spark, [lambda: warehouse.totals, partial(warehouse.delivered, LOGS)]
    )
    added = warehouse.merge_logs(incoming).selectExpr("msno", "log_count AS added_rows")
    return totals.read().join(added, "msno", "left").fillna({"added_rows": 0})


def refresh_interval_features(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Merge delivered transactions and recompute the stored interval features for affected members only.

    Returns the features, with `refreshed` set on the members whose history this run changed.
    """
    warehouse = Warehouse(spark, source, output_dir)
    table = warehouse.store.table("member_intervals")

    def refresh() -> None:
        warehouse.refresh(
            table,
            [warehouse.transactions],
            partial(_build_interval_features, warehouse),
        )

    _, incoming = run_concurrently(
        spark, [refresh, partial(warehouse.delivered, TRANSACTIONS)]
    )
    added = warehouse.merge_transactions(incoming)
    refresh()
    changed_members = (
        added.filter("transaction_date IS NOT NULL")
        .selectExpr("msno", "true AS refreshed")
        .distinct()
    )
    return (
        table.read().join(changed_members, "msno", "left").fillna({"refreshed": False})
    )


def refresh_feature_table(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Merge a delivery of all four feeds and recompute the stored features for affected members only.

    Updates `member_features` for all members and `feature_table` for labelled members, and returns the
    latter. Rejected lines go to `quarantine`, and `delivered_files` lists the delivery's files.
    """
    warehouse = Warehouse(spark, source, output_dir)
    stored_features = warehouse.store.table(STORED_FEATURES)
    feature_table = warehouse.store.table("feature_table")

    def build_labelled_features(members: DataFrame | None) -> DataFrame:
        return features.attach_labels(
            _filter_by_members(warehouse.labels.read(), members),
            _filter_by_members(stored_features.read(), members),
        )

    def refresh() -> None:
        _refresh_member_features(warehouse)
        warehouse.refresh(
            feature_table, [stored_features, warehouse.labels], build_labelled_features
        )

    if not feature_table.exists():
        refresh()
    _merge_all_feeds(warehouse)
    refresh()
    return feature_table.read()


def rescore_after_delivery(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    model_path: str | None = None,
) -> DataFrame:
    """Apply a delivery to the stored features of all members, and rescore affected members with a saved decision tree.

    The first run snapshots the existing features as `baseline_features`, and fits `churn_tree` on them
    unless `model_path` is given. Returns `rescored_members`, which compares each member's current slots
    and probability with that baseline, so the result does not depend on how files were batched into runs.
    """
    warehouse = Warehouse(spark, source, output_dir)
    stored_features = warehouse.store.table(STORED_FEATURES)
    baseline = warehouse.store.table("baseline_features")
    model_table = (
        StoredTable(spark, model_path)
        if model_path
        else warehouse.store.table("churn_tree")
    )
    if not baseline.exists():
        _refresh_member_features(warehouse)
        baseline.replace(stored_features.read())
    if not model_path and not model_table.exists():
        labelled_features = with_split(
            features.attach_labels(warehouse.labels.read(), baseline.read()), seed
        )
        fit_decision_tree(Sample.of(labelled_features), seed).save(model_table)
    model, _ = run_concurrently(
        spark,
        [partial(ChurnModel.load, model_table), partial(_merge_all_feeds, warehouse)],
    )
    _refresh_member_features(warehouse)

    def rescore_members(members: DataFrame | None) -> DataFrame:
        def score_table(
            table: StoredTable, slots_column: str, probability_column: str
        ) -> DataFrame:
            encoded = with_slots(
                _filter_by_members(table.read(), members)
            ).withColumnRenamed("slots", slots_column)
            return model.score_members(
                encoded, slots_column, score_name=probability_column
            ).drop("prediction")

        change_expr = "CASE WHEN earlier IS NULL THEN 'new' WHEN earlier = present THEN 'unchanged' ELSE 'changed' END"
        return (
            score_table(stored_features, "present", "churn_probability")
            .join(
                score_table(baseline, "earlier", "previous_probability"), "msno", "left"
            )
            .join(
                features.filter_known_labels(
                    _filter_by_members(warehouse.labels.read(), members)
                ),
                "msno",
                "left",
            )
            .withColumns({"features": F.col("present"), "change": F.expr(change_expr)})
            .select(
                "msno",
                "is_churn",
                "features",
                "change",
                "previous_probability",
                "churn_probability",
            )
        )

    scores = warehouse.store.table("rescored_members")
    warehouse.refresh(
        scores,
        [stored_features, warehouse.labels],
        rescore_members,
        made_with=model_table.newest_folder(),
    )
    return scores.read()


def _merge_all_feeds(warehouse: Warehouse) -> None:
    validated_lines, receipts = warehouse.receive(FEEDS)
    with ExitStack() as stack:
        feeds = [
            (feed, stack.enter_context(cached(lines)))
            for feed, lines in zip(FEEDS, validated_lines, strict=True)
        ]
        accepted = {feed.name: get_accepted_rows(lines, feed) for feed, lines in feeds}
        rejected = union_all(rejected_lines(lines, feed) for feed, lines in feeds)
        run_concurrently(
            warehouse.store.spark,
            [
                lambda: quarantine_rejected_lines(warehouse.store, rejected),
                lambda: warehouse.merge_members(accepted[MEMBERS.name]),
                lambda: warehouse.merge_labels(accepted[LABELS.name]),
                lambda: warehouse.merge_transactions(accepted[TRANSACTIONS.name]),
                lambda: warehouse.merge_logs(accepted[LOGS.name]),
            ],
        )
    warehouse.store.report(
        "delivered_files", union_all(receipt.report() for receipt in receipts)
    )


def _refresh_member_features(warehouse: Warehouse) -> None:
    profiles, _, transactions, totals = warehouse.all_tables()

    def build_features(members: DataFrame | None) -> DataFrame:
        listeners = features.listener_profiles(
            _filter_by_members(profiles.read(), members),
            _filter_by_members(totals.read(), members),
        )
        return features.member_features(
            listeners, _summarize_transactions(warehouse, members)
        )

    warehouse.refresh(
        warehouse.store.table(STORED_FEATURES),
        [profiles, transactions, totals],
        build_features,
    )


def _filter_by_members(rows: DataFrame, members: DataFrame | None) -> DataFrame:
    return (
        rows
        if members is None
        else prefilter_by_members(rows, members).join(members, "msno", "left_semi")
    )


def _summarize_transactions(
    warehouse: Warehouse, members: DataFrame | None
) -> DataFrame:
    transactions = warehouse.transactions.read()
    return (
        features.transaction_summary(transactions)
        if members is None
        else features.transaction_summary_for_members(transactions, members)
    )


def _build_interval_features(
    warehouse: Warehouse, members: DataFrame | None
) -> DataFrame:
    return _summarize_transactions(warehouse, members).select("msno", *INTERVAL_COLUMNS)

"""Jobs that train, explain, compare and apply churn models.

Unless noted otherwise, each job rebalances and splits the feature table using `seed` and fits on the
train split. Both splits are then about 50% churners, and the predicted probabilities reflect that
balance: they can rank members, but are not calibrated to the churn rate of the full population.

The folder that deliveries are merged into is also a valid source. Jobs that use the standard feature
slots then read its stored features and never read transactions or logs.
"""

from datetime import date
from functools import partial

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.concurrency import run_concurrently
from lapsewatch.functions.dates import day_literal, filter_on_or_before
from lapsewatch.functions.draws import DEFAULT_SEED
from lapsewatch.models import (
    classifiers,
    coefficients,
    experiments,
    linear,
    priorities,
    rules,
)
from lapsewatch.models.classifiers import FOREST_TREES, ChurnModel, Classifier
from lapsewatch.models.sample import Sample
from lapsewatch.operators import features, profiling
from lapsewatch.operators.evaluation import (
    CONFUSION_COLUMNS,
    calibration,
    confusion_metrics,
    evaluate,
)
from lapsewatch.operators.features import EXTENDED_COLUMNS, EXTENDED_SLOTS
from lapsewatch.operators.frames import union_all
from lapsewatch.operators.sampling import (
    RETAINED_SAMPLE_FRACTION,
    TRAIN_FRACTION,
    is_held_out,
    is_sampled,
    split_sizes,
    calibrate_probability,
    with_split,
)
from lapsewatch.operators.slots import MONTH_SLOTS, SLOT_COUNT, with_slots, with_vector
from lapsewatch.operators.usage import compute_totals_by_cutoff
from lapsewatch.plans.default_days import (
    EARLIER_LABEL_CUTOFF,
    HISTORY_END,
    LABEL_CUTOFF,
)
from lapsewatch.plans.features import get_feature_table, member_rows
from lapsewatch.sources.inputs import Inputs, Source
from lapsewatch.sources.libsvm import read_libsvm, write_libsvm
from lapsewatch.sources.scratch import materialize, create_small_dataframe
from lapsewatch.sources.store import Store, StoredTable

PREVIEW_ROWS = 5
PREVIEW_SCORES = 10

# Deviations and trends within this tolerance of zero are floating-point noise that a tree must not split on.
ROUNDING_TOLERANCE = 1e-9


def churn_training_run(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    retained_share: float = RETAINED_SAMPLE_FRACTION,
    train_share: float = TRAIN_FRACTION,
    interval_parts: str | None = None,
) -> DataFrame:
    """Train and evaluate a decision tree, random forest and linear SVM end to end from the four input tables.

    Writes `data_profile`, `category_domains`, `feature_table`, `feature_preview`, `split_sizes`,
    `decision_tree_rules`, `random_forest_rules`, `svm_score_preview` and `metrics`.
    """
    inputs = Inputs(spark, source)
    store = Store(spark, output_dir)
    features_df, *_ = run_concurrently(
        spark,
        [
            lambda: store.publish(
                "feature_table", get_feature_table(inputs, interval_parts)
            ),
            lambda: store.report(
                "data_profile", profiling.build_profile_report(*inputs.histories)
            ),
            lambda: store.publish(
                "category_domains",
                profiling.category_domains(inputs.members, inputs.transactions),
            ),
        ],
    )
    split_df = with_split(features_df, seed, retained_share, train_share)
    sample = Sample.of(split_df)
    tree, forest, svm, *_ = run_concurrently(
        spark,
        [
            lambda: classifiers.fit_decision_tree(sample, seed),
            lambda: classifiers.fit_random_forest(sample, seed),
            lambda: linear.fit_linear_svm(sample),
            lambda: store.report(
                "feature_preview", features_df.orderBy("msno").limit(PREVIEW_ROWS)
            ),
            lambda: store.report("split_sizes", split_sizes(split_df)),
        ],
    )
    tree_scores = experiments.score_all(
        sample, {"decision_tree": tree, "random_forest": forest}, ["train", "test"]
    )
    svm_scores = experiments.score_all(sample, {"linear_svm": svm}, ["test"])
    keys = ["model", "split"]
    all_metrics = confusion_metrics(tree_scores, keys).unionByName(
        evaluate(svm_scores, keys), allowMissingColumns=True
    )
    metrics = all_metrics.select(*keys, *CONFUSION_COLUMNS, "error", "auc")
    test_preview_df = (
        sample.rows.filter("split = 'test'").orderBy("msno").limit(PREVIEW_SCORES)
    )
    stored_metrics, *_ = run_concurrently(
        spark,
        [
            lambda: store.report("metrics", metrics),
            lambda: store.report("svm_score_preview", svm.score(test_preview_df)),
            lambda: _write_rules(store, "decision_tree", tree, 1),
            lambda: _write_rules(store, "random_forest", forest, FOREST_TREES),
        ],
    )
    return stored_metrics


def extended_training_run(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    model_path: str | None = None,
) -> DataFrame:
    """Train and save a decision tree on all 144 feature slots, including recent listening, and score every member.

    Writes `extended_tree`, `extended_tree_rules`, `extended_tree_errors` and `extended_scores`. If
    `model_path` points to a saved extended tree, the job only scores members and does not read labels.
    """
    inputs = Inputs(spark, source)
    store = Store(spark, output_dir)
    members = features.extended_member_features(
        inputs.members, inputs.transactions, inputs.logs
    ).withColumns(
        {
            name: F.expr(f"if(abs({name}) <= {ROUNDING_TOLERANCE}, 0, {name})")
            for name in EXTENDED_SLOTS
        }
    )
    labels = (
        create_small_dataframe(spark, [], "msno string, is_churn int")
        if model_path
        else inputs.labels
    )
    split_df = materialize(
        members.join(
            with_split(features.filter_known_labels(labels), seed), "msno", "left"
        )
    )
    model_table = (
        StoredTable(spark, model_path) if model_path else store.table("extended_tree")
    )
    if not model_path:
        tree = classifiers.fit_decision_tree(Sample.of(split_df, EXTENDED_SLOTS), seed)
        run_concurrently(
            spark,
            [
                partial(tree.save, model_table),
                partial(_write_rules, store, "extended_tree", tree, 1),
            ],
        )

    examples = with_slots(split_df, EXTENDED_SLOTS).withColumnRenamed("slots", "values")
    scored_df = ChurnModel.load(model_table).score_members(
        examples, "is_churn", "split", "values"
    )
    scores = store.publish(
        "extended_scores", scored_df.withColumnRenamed("values", "features")
    )
    if not model_path:
        store.report(
            "extended_tree_errors",
            confusion_metrics(scores.filter("split != 'unused'"), ["split"]),
        )
    return scores


def libsvm_training_run(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    train_files: str | None = None,
    test_files: str | None = None,
) -> DataFrame:
    """Export the train and test splits in LIBSVM format, then fit a linear SVM and predict using only those files.

    Writes `libsvm_train`, `libsvm_test`, `libsvm_predictions`, and `libsvm_errors` with the exact ROC AUC.
    If `train_files` and `test_files` are provided, the job uses them and does not read any input table.
    """
    store = Store(spark, output_dir)
    split_paths = {"train": train_files, "test": test_files}
    if not any(split_paths.values()):
        split_df = with_slots(
            with_split(_build_rebalanced_table(Inputs(spark, source), seed), seed)
        )
        for split in split_paths:
            export_table = store.table(f"libsvm_{split}")
            write_libsvm(split_df.filter(F.col("split") == split), export_table)
            split_paths[split] = export_table.path
    elif not all(split_paths.values()):
        raise ValueError("Give both train_files and test_files, or neither.")

    dfs = (
        read_libsvm(spark, path, SLOT_COUNT).withColumn("split", F.lit(split))
        for split, path in split_paths.items()
    )
    sample = Sample.of_examples(union_all(dfs))
    scored_df = linear.fit_linear_svm(sample).score(
        sample.rows.withColumn("values", vector_to_array("features"))
    )
    predictions = scored_df.selectExpr(
        "split",
        "is_churn AS label",
        "`values` AS features",
        "score AS margin",
        "prediction",
    )
    write_metrics = partial(
        store.report, "libsvm_errors", evaluate(scored_df, ["split"])
    )
    return run_concurrently(
        spark,
        [partial(store.publish, "libsvm_predictions", predictions), write_metrics],
    )[0]


def decision_tree_churn(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict churn for every labelled member with a decision tree of depth 5.

    Writes `decision_tree_predictions` and `decision_tree_errors`.
    """
    split_df = _build_split_table(spark, source, seed)
    model = classifiers.fit_decision_tree(Sample.of(split_df), seed)
    return _publish_predictions(
        Store(spark, output_dir), "decision_tree", model, split_df
    )


def random_forest_churn(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict churn for every labelled member with a random forest of ten trees.

    Writes `random_forest_predictions` and `random_forest_errors`.
    """
    split_df = _build_split_table(spark, source, seed)
    model = classifiers.fit_random_forest(Sample.of(split_df), seed)
    return _publish_predictions(
        Store(spark, output_dir), "random_forest", model, split_df
    )


def boosted_trees_churn(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict churn for every labelled member with gradient-boosted trees.

    Writes `boosted_trees_predictions` and `boosted_trees_errors`.
    """
    split_df = _build_split_table(spark, source, seed)
    model = classifiers.fit_boosted_trees(Sample.of(split_df), seed)
    return _publish_predictions(
        Store(spark, output_dir), "boosted_trees", model, split_df
    )


def pca_decision_tree(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict churn for every labelled member with a decision tree trained on ten principal components.

    Writes `component_tree_predictions` and `component_tree_errors`.
    """
    split_df = _build_split_table(spark, source, seed)
    model = classifiers.fit_component_tree(Sample.of(split_df), seed)
    return _publish_predictions(
        Store(spark, output_dir), "component_tree", model, split_df
    )


def logistic_regression_churn(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    libsvm_examples: str | None = None,
) -> DataFrame:
    """Predict a churn probability for every labelled member with logistic regression.

    Writes `logistic_regression_predictions` and `logistic_regression_errors`. If `libsvm_examples`
    is set, those LIBSVM files are used for scaling and fitting instead of the train split.
    """
    split_df = _build_split_table(spark, source, seed)
    if libsvm_examples:
        sample = Sample.of_examples(read_libsvm(spark, libsvm_examples, SLOT_COUNT))
    else:
        sample = Sample.of(split_df)
    model = linear.fit_logistic_regression(sample)
    return _publish_predictions(
        Store(spark, output_dir), "logistic_regression", model, split_df
    )


def linear_svm_margins(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the raw linear SVM margin for every labelled member; a margin >= 0 predicts churn.

    Writes `linear_svm_predictions`, and `linear_svm_errors` with the exact ROC AUC.
    """
    split_df = _build_split_table(spark, source, seed)
    store = Store(spark, output_dir)
    model = linear.fit_linear_svm(Sample.of(split_df))
    scored_df = model.score_members(split_df, "is_churn", "split", score_name="margin")
    margins = store.publish("linear_svm_predictions", scored_df)
    eval_df = margins.filter("split != 'unused'").withColumnRenamed("margin", "score")
    store.report("linear_svm_errors", evaluate(eval_df, ["split"]))
    return margins


def decision_tree_rules(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the decision tree's split and leaf nodes as a table, with member counts per node.

    Also writes the rules as text to `decision_tree_rules`.
    """
    split_df = _build_split_table(spark, source, seed)
    model = classifiers.fit_decision_tree(Sample.of(split_df), seed)
    nodes = _write_rules(Store(spark, output_dir), "decision_tree", model, 1)
    return rules.build_rule_table(model, nodes, with_vector(split_df)).drop("tree_no")


def random_forest_rules(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the random forest's split and leaf nodes as a table, with member counts per node.

    Also writes the rules as text to `random_forest_rules`.
    """
    split_df = _build_split_table(spark, source, seed)
    model = classifiers.fit_random_forest(Sample.of(split_df), seed)
    nodes = _write_rules(Store(spark, output_dir), "random_forest", model, FOREST_TREES)
    return rules.build_rule_table(model, nodes, with_vector(split_df))


def forest_feature_importance(
    spark: SparkSession, source: Source, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Rank the feature slots by random forest feature importance."""
    sample = draw_sample(Inputs(spark, source), seed)
    return rules.slot_importance(spark, classifiers.fit_random_forest(sample, seed))


def svm_weights(spark: SparkSession, source: Source) -> DataFrame:
    """Return the linear SVM weight per feature slot, fitted on all examples with class weights instead of sampling."""
    return coefficients.svm_weights(_build_full_sample(spark, source))


def logistic_coefficients(spark: SparkSession, source: Source) -> DataFrame:
    """Return the logistic regression coefficient per feature slot, fitted on all examples."""
    return coefficients.logistic_coefficients(_build_full_sample(spark, source))


def compare_models(
    spark: SparkSession, source: Source, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare all five classifiers on the same train/test split."""
    return experiments.compare_models(draw_sample(Inputs(spark, source), seed), seed)


def model_disagreement(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Report how the test errors of the tree, forest and SVM overlap, and whether they differ significantly.

    Writes members with conflicting predictions to `disputed_members`, with the label and all three predictions.
    """
    sample = draw_sample(Inputs(spark, source), seed)
    names = ("decision_tree", "random_forest", "linear_svm")
    models = experiments.fit_all(
        sample, {name: experiments.default_fitters(seed)[name] for name in names}
    )
    predictions = materialize(experiments.predictions_by_model(sample, models))
    Store(spark, output_dir).publish(
        "disputed_members", predictions.filter(F.least(*names) < F.greatest(*names))
    )
    return experiments.disagreement(predictions, names)


def feature_ablation(
    spark: SparkSession, source: Source, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Measure how much the interval and listening features contribute to decision tree accuracy."""
    return experiments.feature_ablation(draw_sample(Inputs(spark, source), seed), seed)


def extended_feature_gain(
    spark: SparkSession, source: Source, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Measure how much the extended columns would improve the decision tree, before assigning them feature slots."""
    feature_groups = {
        "standard": SLOT_COUNT,
        "with_subscription_details": SLOT_COUNT
        + EXTENDED_COLUMNS.index("mean_lapse_days")
        + 1,
        "with_recent_listening": SLOT_COUNT + len(EXTENDED_COLUMNS),
    }
    sampled_df = materialize(
        features.extended_feature_table(*Inputs(spark, source).histories).filter(
            is_sampled(seed)
        )
    )
    return experiments.feature_ablation(
        Sample.of(with_split(sampled_df, seed), EXTENDED_COLUMNS), seed, feature_groups
    )


def churn_calibration(
    spark: SparkSession, source: Source, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Correct the logistic regression probabilities for rebalancing and check calibration at the true churn rate.

    Uses all held-out members, including those dropped by rebalancing. For each probability bin, returns
    predicted and observed churn, and the cumulative recall of a campaign targeting that bin and above.
    """
    split_df = _build_split_table(spark, source, seed)
    model = linear.fit_logistic_regression(Sample.of(split_df))
    scored_df = model.score_members(split_df.filter(is_held_out(seed)), "is_churn")
    return calibration(
        scored_df.withColumn("score", calibrate_probability("churn_probability"))
    )


def tune_models(
    spark: SparkSession, source: Source, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Tune tree depth, forest size and SVM regularization on a validation split, then test the best models."""
    return experiments.tune_models(draw_sample(Inputs(spark, source), seed), seed)


def score_current_members(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    scoring_day: date = HISTORY_END,
    seed: int = DEFAULT_SEED,
    model_path: str | None = None,
) -> DataFrame:
    """Score every member with an active subscription, labelled or not, using a saved decision tree.

    If `model_path` is set, loads that model and does not read labels. Otherwise, first fits a tree
    and saves it as `churn_tree`. Writes `member_scores`.
    """
    inputs = Inputs(spark, source)
    store = Store(spark, output_dir)
    members = member_rows(inputs)
    if model_path:
        model_table = StoredTable(spark, model_path)
    else:
        members = materialize(members)
        model_table = store.table("churn_tree")
        sample = Sample.of(
            with_split(features.attach_labels(inputs.labels, members), seed)
        )
        classifiers.fit_decision_tree(sample, seed).save(model_table)
    active_members = features.filter_active_subscribers(members, scoring_day)
    return store.publish(
        "member_scores",
        ChurnModel.load(model_table).score_members(active_members, "expire_date"),
    )


def retention_priority_list(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    scoring_day: date = HISTORY_END,
) -> DataFrame:
    """Rank all active subscriptions by expected revenue loss, with the top churn driver for each.

    The probabilities come from logistic regression on all examples, so they reflect the true churn
    rate. Writes `retention_priorities`, which is empty unless the labels contain both classes.
    """
    inputs = Inputs(spark, source)
    members = materialize(member_rows(inputs))
    sample = Sample.of(
        _assign_all_to_train(features.attach_labels(inputs.labels, members))
    )
    if sample.has_both_classes:
        model = linear.fit_logistic_regression(sample)
        ranked_df = priorities.rank_by_expected_loss(
            model, features.filter_active_subscribers(members, scoring_day)
        )
    else:
        ranked_df = create_small_dataframe(spark, [], priorities.PRIORITY_SCHEMA)
    return Store(spark, output_dir).publish("retention_priorities", ranked_df)


def out_of_time_backtest(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    train_as_of: date = EARLIER_LABEL_CUTOFF,
    test_as_of: date = LABEL_CUTOFF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a decision tree at one cutoff date and test it at a later one at the true churn rate, as in production.

    Training excludes data dated after `test_as_of`, and the month slots, which do not generalize across
    periods. Writes `backtest_predictions`, and `backtest_metrics` with churn rate, error and ROC AUC.
    """
    inputs = Inputs(spark, source)
    store = Store(spark, output_dir)
    totals = materialize(
        compute_totals_by_cutoff(inputs.logs, [train_as_of, test_as_of])
    )

    def train_model() -> ChurnModel:
        transactions = filter_on_or_before(
            inputs.transactions, "transaction_date", test_as_of
        )
        train_df = features.feature_table_as_of(
            inputs.members, transactions, totals, train_as_of
        )
        sampled_df = materialize(train_df.filter(is_sampled(seed)))
        non_month_slots = [
            slot for slot in range(SLOT_COUNT) if slot not in MONTH_SLOTS
        ]
        return classifiers.fit_decision_tree(
            Sample.of(_assign_all_to_train(sampled_df)), seed, slots=non_month_slots
        )

    def build_test_features() -> DataFrame:
        return materialize(
            features.feature_table_as_of(
                inputs.members, inputs.transactions, totals, test_as_of
            )
        )

    model, test_df = run_concurrently(spark, [train_model, build_test_features])
    predictions = store.publish(
        "backtest_predictions", model.score_members(test_df, "is_churn")
    )
    scored_df = predictions.withColumns(
        {"as_of": day_literal(test_as_of), "score": F.col("churn_probability")}
    )
    store.report("backtest_metrics", evaluate(scored_df, ["as_of"]))
    return predictions


def draw_sample(inputs: Inputs, seed: int) -> Sample:
    """Build the rebalanced train/test sample, for jobs that do not need the full feature table."""
    return Sample.of(with_split(_build_rebalanced_table(inputs, seed), seed))


def _build_rebalanced_table(inputs: Inputs, seed: int) -> DataFrame:
    """Build the rebalanced feature table. Sampling needs only the ID and label, so it precedes feature computation."""
    if inputs.stored_features is not None:
        return materialize(get_feature_table(inputs).filter(is_sampled(seed)))
    labels, *other_inputs = inputs.histories
    return materialize(
        features.feature_table_for_subset(
            labels.filter(is_sampled(seed)), *other_inputs
        )
    )


def _build_split_table(spark: SparkSession, source: Source, seed: int) -> DataFrame:
    """Build the full feature table with a `split` column, materialized for reuse in training and scoring."""
    return materialize(with_split(get_feature_table(Inputs(spark, source)), seed))


def _build_full_sample(spark: SparkSession, source: Source) -> Sample:
    return Sample.of(
        _assign_all_to_train(materialize(get_feature_table(Inputs(spark, source))))
    )


def _assign_all_to_train(table: DataFrame) -> DataFrame:
    return table.withColumn("split", F.lit("train"))


def _publish_predictions(
    store: Store, name: str, model: Classifier, table: DataFrame
) -> DataFrame:
    predictions = store.publish(
        f"{name}_predictions", model.score_members(table, "is_churn", "split")
    )
    store.report(
        f"{name}_errors",
        confusion_metrics(predictions.filter("split != 'unused'"), ["split"]),
    )
    return predictions


def _write_rules(
    store: Store, name: str, model: ChurnModel, trees: int
) -> list[rules.Node]:
    nodes = rules.extract_tree_nodes(store.spark, model, trees)
    rules.write_rule_text(nodes, model.slot_names, store.table(f"{name}_rules"))
    return nodes

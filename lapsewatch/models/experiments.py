"""Model comparison, feature ablation and hyperparameter tuning on a shared sample."""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.concurrency import run_concurrently
from lapsewatch.models.classifiers import (
    Classifier,
    fit_boosted_trees,
    fit_decision_tree,
    fit_random_forest,
)
from lapsewatch.models.linear import fit_linear_svm, fit_logistic_regression
from lapsewatch.models.sample import Sample
from lapsewatch.operators.evaluation import (
    CONFUSION_COLUMNS,
    confusion_metrics,
    evaluate,
)
from lapsewatch.operators.frames import aggregate_rows, union_all
from lapsewatch.operators.slots import SLOT_COUNT, SLOT_NAMES
from lapsewatch.sources.scratch import create_small_dataframe

FitFunction = Callable[[Sample], Classifier]

# Each feature group is a prefix of the feature vector, given as a slot count.
FEATURE_GROUPS = {
    "profile_payment": SLOT_NAMES.index("renewal_last"),
    "with_intervals": SLOT_NAMES.index("total_secs"),
    "with_usage": SLOT_COUNT,
}

# Maps each model to a hyperparameter and its candidate values. Ties go to the earlier candidate.
TUNING_GRID = {
    "decision_tree": ("depth", (3, 5, 8)),
    "random_forest": ("trees", (10, 20, 40)),
    "linear_svm": ("penalty", (0.0005, 0.005, 0.05)),
}


def default_fitters(seed: int) -> dict[str, FitFunction]:
    """Return a fit function with default hyperparameters for each of the five classifiers."""
    return {
        "decision_tree": partial(fit_decision_tree, seed=seed),
        "random_forest": partial(fit_random_forest, seed=seed),
        "linear_svm": fit_linear_svm,
        "logistic_regression": fit_logistic_regression,
        "boosted_trees": partial(fit_boosted_trees, seed=seed),
    }


def fit_all(
    sample: Sample, fitters: Mapping[str, FitFunction]
) -> dict[str, Classifier]:
    """Fit several models concurrently on the same sample."""
    models = run_concurrently(
        sample.rows.sparkSession, [partial(fit, sample) for fit in fitters.values()]
    )
    return dict(zip(fitters, models, strict=True))


def score_all(
    sample: Sample, models: Mapping[str, Classifier], splits: Sequence[str]
) -> DataFrame:
    """Score the given splits with every model, returning (model, split, is_churn, score, prediction).

    An unlabeled placeholder row is added per model and split, so that empty splits still appear
    after grouping. Placeholders do not affect the metrics.
    """
    df = sample.rows.filter(F.col("split").isin(*splits)).select(
        "split", "is_churn", "features"
    )
    scored_df = union_all(
        model.score(df).withColumn("model", F.lit(name))
        for name, model in models.items()
    )
    group_keys = [(name, split) for name in models for split in splits]
    return scored_df.unionByName(
        create_small_dataframe(
            df.sparkSession, group_keys, "model string, split string"
        ).coalesce(1),
        allowMissingColumns=True,
    )


def compare_models(sample: Sample, seed: int) -> DataFrame:
    """Evaluate all five classifiers on the test split and rank them by accuracy in `place`."""
    scored_df = score_all(sample, fit_all(sample, default_fitters(seed)), ["test"])
    return evaluate(scored_df, ["model"]).selectExpr(
        "model",
        *CONFUSION_COLUMNS,
        "accuracy",
        "auc",
        "rank() OVER (ORDER BY accuracy DESC) AS place",
    )


def feature_ablation(
    sample: Sample, seed: int, groups: Mapping[str, int] = FEATURE_GROUPS
) -> DataFrame:
    """Evaluate a decision tree per feature group on the test split, with its accuracy `gain` over the smallest."""
    fitters = {
        group: partial(fit_decision_tree, seed=seed, slots=range(size))
        for group, size in groups.items()
    }
    sizes_sql = ", ".join(f"'{group}', {size}" for group, size in groups.items())
    return (
        confusion_metrics(
            score_all(sample, fit_all(sample, fitters), ["test"]), ["model"]
        )
        .selectExpr(
            "model AS feature_group",
            f"map({sizes_sql})[model] AS slot_count",
            *CONFUSION_COLUMNS,
            "accuracy",
        )
        .withColumn(
            "gain", F.expr("accuracy - first(accuracy) OVER (ORDER BY slot_count)")
        )
    )


def tune_models(sample: Sample, seed: int) -> DataFrame:
    """Run a grid search on a validation split, then refit and test only each model's best candidate."""
    defaults = default_fitters(seed)
    candidates = {
        model: {
            f"{model} {value}": partial(defaults[model], **{parameter: value})
            for value in values
        }
        for model, (parameter, values) in TUNING_GRID.items()
    }
    fitters = {
        name: fit for group in candidates.values() for name, fit in group.items()
    }
    validation_accuracy = _compute_accuracies(
        sample.with_validation(seed), fitters, "validation"
    )
    best_candidates = [
        max(group, key=lambda name: validation_accuracy[name] or 0.0)
        for group in candidates.values()
    ]
    test_accuracy = _compute_accuracies(
        sample, {name: fitters[name] for name in best_candidates}, "test"
    )
    rows = [
        (
            model,
            candidate_no,
            float(value),
            validation_accuracy[name],
            name in best_candidates,
            test_accuracy.get(name),
        )
        for model, (_, values) in TUNING_GRID.items()
        for candidate_no, (value, name) in enumerate(
            zip(values, candidates[model], strict=True), start=1
        )
    ]
    return create_small_dataframe(
        sample.rows.sparkSession,
        rows,
        "model string, candidate int, setting double, validation_accuracy double, chosen boolean,"
        " test_accuracy double",
    )


def predictions_by_model(sample: Sample, models: Mapping[str, Classifier]) -> DataFrame:
    """Return one row per test member with `msno`, `is_churn` and a prediction column named after each model."""
    test_df = sample.rows.filter("split = 'test'").select(
        "msno", "is_churn", "features"
    )
    scored_df = union_all(
        model.score(test_df).withColumn("model", F.lit(name))
        for name, model in models.items()
    )
    return scored_df.groupBy("msno", "is_churn").agg(
        *(
            F.expr(f"max(if(model = '{name}', prediction, NULL)) AS {name}")
            for name in models
        )
    )


def disagreement(predictions_df: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Return the correct/incorrect contingency table and McNemar's exact p-value for each pair of models."""
    all_wrong_sql = " AND ".join(f"{name} != is_churn" for name in model_names)
    pair_exprs = [
        {
            "model_a": f"'{a}'",
            "model_b": f"'{b}'",
            "both_right": f"count_if({a} = is_churn AND {b} = is_churn)",
            "only_a_right": f"count_if({a} = is_churn AND {b} != is_churn)",
            "only_b_right": f"count_if({a} != is_churn AND {b} = is_churn)",
            "both_wrong": f"count_if({a} != is_churn AND {b} != is_churn)",
            "all_wrong": f"count_if({all_wrong_sql})",
            "disagreement": f"avg(int({a} != {b}))",
        }
        for a, b in combinations(model_names, 2)
    ]
    counts_df = aggregate_rows(predictions_df, pair_exprs)
    rows = [
        (*row, sign_test(row.only_a_right, row.only_b_right))
        for row in counts_df.collect()
    ]
    return create_small_dataframe(
        predictions_df.sparkSession, rows, f"{counts_df.schema.toDDL()}, p_value double"
    )


def sign_test(wins: int, losses: int) -> float:
    """Return the two-sided p-value of an exact binomial test with success probability 0.5."""
    n, k = wins + losses, min(wins, losses)
    log_binomial_coef = (
        math.lgamma(n + 1) - math.lgamma(wins + 1) - math.lgamma(losses + 1)
    )
    pmf = math.exp(log_binomial_coef - n * math.log(2))
    tail_probability = 0.0
    while tail_probability + pmf > tail_probability:
        tail_probability += pmf
        pmf *= k / (n - k + 1)
        k -= 1
    return min(2 * tail_probability, 1.0)


def _compute_accuracies(
    sample: Sample, fitters: Mapping[str, FitFunction], split: str
) -> dict[str, float | None]:
    scored_df = score_all(sample, fit_all(sample, fitters), [split])
    return dict(
        confusion_metrics(scored_df, ["model"]).select("model", "accuracy").collect()
    )

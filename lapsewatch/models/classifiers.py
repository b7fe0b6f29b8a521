"""Tree-based classifiers. Each is one Spark ML pipeline from the raw 105-slot feature vector to a prediction.

Trees are fitted on unscaled features. Scaling would not change which members a split separates, and
skipping it keeps thresholds in their original units: days, seconds and prices.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    ClassificationModel,
    DecisionTreeClassifier,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import (
    IndexToString,
    SQLTransformer,
    StringIndexerModel,
    VectorIndexer,
    VectorSlicer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.draws import DEFAULT_SEED
from lapsewatch.models.sample import Sample
from lapsewatch.models.saved import load_pipeline, save_pipeline
from lapsewatch.models.scaling import COMPONENTS, fit_pca, fit_scaler
from lapsewatch.operators.slots import SLOT_NAMES, with_vector
from lapsewatch.sources.scratch import create_small_dataframe
from lapsewatch.sources.store import StoredTable

TREE_DEPTH = 5
FOREST_TREES = 10

# A feature with at most this many distinct values in the sample is treated as categorical.
TREE_CATEGORIES = 10
FOREST_CATEGORIES = 4

# Every level of every boosted tree requires a pass over the data, so use a few shallow trees.
BOOSTED_TREES = 12
BOOSTING_DEPTH = 3
BOOSTING_RATE = 0.3


class Classifier(ABC):
    """Base class for fitted churn models."""

    # Columns appended after the 105 standard slots in this model's feature vector.
    extra_columns: tuple[str, ...] = ()

    @abstractmethod
    def score(self, examples: DataFrame) -> DataFrame:
        """Replace `features` with `score` and `prediction` (1 for churn). No label is needed.

        The score is the probability of churn, or the margin in the case of the SVM.
        """

    def score_members(
        self,
        features_df: DataFrame,
        *passthrough_cols: str,
        score_name: str = "churn_probability",
    ) -> DataFrame:
        """Score a table of feature columns and return `msno`, `passthrough_cols`, the score and `prediction`."""
        examples = with_vector(features_df, self.extra_columns).select(
            "msno", *passthrough_cols, "features"
        )
        return self.score(examples).withColumnRenamed("score", score_name)


@dataclass(frozen=True)
class ChurnModel(Classifier):
    """A persistable Spark ML classifier together with the encoding stages that it was fitted with."""

    pipeline: PipelineModel
    extra_columns: tuple[str, ...] = ()

    def score(self, examples: DataFrame) -> DataFrame:
        if self.stage(ClassificationModel) is None:
            score = F.col("score")
            prediction = F.col("prediction")
        else:
            score = vector_to_array("probability")[self.labels.index(1)]
            prediction = F.col("predicted_label")
        passthrough_cols = [name for name in examples.columns if name != "features"]
        scored_df = self.pipeline.transform(examples).withColumn("score", score)
        return scored_df.select(
            *passthrough_cols, "score", prediction.cast("int").alias("prediction")
        )

    @property
    def slot_names(self) -> tuple[str, ...]:
        """The feature names in the order that the model expects."""
        return SLOT_NAMES + self.extra_columns

    def stage(self, stage_type: type) -> Transformer | None:
        """Return the first pipeline stage of the given type, or None if there is none."""
        return next(
            (stage for stage in self.pipeline.stages if isinstance(stage, stage_type)),
            None,
        )

    @property
    def labels(self) -> list[int]:
        """The labels in the order of the classifier's class indices."""
        return [int(label) for label in self.stage(IndexToString).getLabels()]

    def save(self, table: StoredTable) -> None:
        """Save the pipeline, along with the feature layout that it expects."""
        layout_df = create_small_dataframe(
            table.spark, enumerate(self.slot_names), "slot int, slot_name string"
        )
        save_pipeline(self.pipeline, layout_df, table)

    @classmethod
    def load(cls, table: StoredTable) -> "ChurnModel":
        """Load the model most recently saved to the table."""
        extra_slots = table.read().filter(F.col("slot") >= len(SLOT_NAMES)).collect()
        return cls(load_pipeline(table), tuple(name for _, name in sorted(extra_slots)))


def fit_decision_tree(
    sample: Sample,
    seed: int = DEFAULT_SEED,
    depth: int = TREE_DEPTH,
    slots: Sequence[int] | None = None,
) -> ChurnModel:
    """Fit a decision tree using Gini impurity, restricted to the feature indices in `slots` if given."""
    tree = DecisionTreeClassifier(
        featuresCol="indexed", leafCol="leaf", maxDepth=depth, seed=seed
    )
    return _fit(
        sample, tree, lambda: _fit_category_stages(sample, TREE_CATEGORIES, slots)
    )


def fit_random_forest(
    sample: Sample, seed: int = DEFAULT_SEED, trees: int = FOREST_TREES
) -> ChurnModel:
    """Fit a random forest using Gini impurity. Its probability is the mean churn rate of a member's leaves."""
    forest = RandomForestClassifier(
        featuresCol="indexed",
        leafCol="leaf",
        numTrees=trees,
        maxDepth=TREE_DEPTH,
        seed=seed,
    )
    return _fit(sample, forest, lambda: _fit_category_stages(sample, FOREST_CATEGORIES))


def fit_boosted_trees(
    sample: Sample, seed: int = DEFAULT_SEED, trees: int = BOOSTED_TREES
) -> ChurnModel:
    """Fit gradient-boosted trees with logistic loss."""
    gbt = GBTClassifier(
        maxIter=trees, maxDepth=BOOSTING_DEPTH, stepSize=BOOSTING_RATE, seed=seed
    )
    return _fit(sample, gbt, lambda: [])


def fit_component_tree(
    sample: Sample, seed: int = DEFAULT_SEED, components: int = COMPONENTS
) -> ChurnModel:
    """Fit a decision tree on the leading principal components of the standardized training set."""

    def fit_pca_stages() -> list[Transformer]:
        scaler = fit_scaler(sample.rows)
        return [scaler, fit_pca(scaler.transform(sample.train), components)]

    return _fit(
        sample,
        DecisionTreeClassifier(
            featuresCol="components", maxDepth=TREE_DEPTH, seed=seed
        ),
        fit_pca_stages,
    )


def _fit(
    sample: Sample,
    classifier: Estimator,
    fit_feature_stages: Callable[[], list[Transformer]],
) -> ChurnModel:
    """Fit a classifier on labels indexed by descending frequency, and decode its predictions."""
    if not sample.has_both_classes:
        only_class = int(sample.churned > 0)
        return constant_model(score=only_class, prediction=only_class)
    labels = ["1", "0"] if sample.churned > sample.retained else ["0", "1"]
    encoder = StringIndexerModel.from_labels(
        labels, inputCol="is_churn", outputCol="label"
    )
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_label", labels=labels
    )
    # Spark's trees reject a feature with more categories than there are rows.
    # Replicating all rows equally avoids this without changing splits or class proportions.
    num_copies = TREE_CATEGORIES // sample.train_size + 1
    train_df = encoder.transform(
        sample.train.withColumn(
            "repeat", F.explode(F.sequence(F.lit(1), F.lit(num_copies)))
        )
    )
    return ChurnModel(
        Pipeline(stages=[*fit_feature_stages(), classifier, decoder]).fit(train_df),
        sample.extra_columns,
    )


def _fit_category_stages(
    sample: Sample, max_categories: int, slots: Sequence[int] | None = None
) -> list[Transformer]:
    """Fit the stages that index categorical features. Values unseen in the sample go to an extra category."""
    indexer = VectorIndexer(
        inputCol="features",
        outputCol="indexed",
        maxCategories=max_categories,
        handleInvalid="keep",
    )
    if slots is None:
        return [indexer.fit(sample.rows)]
    slicer = VectorSlicer(inputCol="features", outputCol="sliced", indices=list(slots))
    return [slicer, indexer.setInputCol("sliced").fit(slicer.transform(sample.rows))]


def constant_model(score: float, prediction: int) -> ChurnModel:
    """Return a model with a fixed score and prediction, the fallback for training sets with fewer than two classes."""
    statement = (
        f"SELECT *, double({score}) AS score, {prediction} AS prediction FROM __THIS__"
    )
    return ChurnModel(PipelineModel([SQLTransformer(statement=statement)]))

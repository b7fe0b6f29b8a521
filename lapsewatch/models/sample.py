"""The modeling dataset, partitioned and checkpointed for iterative training."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.draws import member_uniform_hash
from lapsewatch.operators.slots import with_vector
from lapsewatch.sources.scratch import checkpoint

# Training runs a job per iteration, so overhead dominates on tiny partitions; huge ones do not fit in memory.
MIN_PARTITION_ROWS = 10_000
MAX_PARTITION_ROWS = 200_000

VALIDATION_SHARE = 0.25


@dataclass(frozen=True)
class Sample:
    """A dataset of (is_churn, split, features) rows and the class counts of its training split.

    Unsupervised stages, such as scaling, are fitted on all `rows`; supervised stages on `train` only.
    The rows are checkpointed: Spark ML caches its own copy and rebuilds it from the checkpoint if an
    executor is lost.
    """

    rows: DataFrame
    churned: int
    retained: int
    partitions: int
    extra_columns: tuple[str, ...] = ()

    @classmethod
    def of(cls, features_df: DataFrame, extra_columns: Sequence[str] = ()) -> "Sample":
        """Build a sample from the train and test rows of a feature table.

        The input must have a `split` column and be cheap to read twice. Rows are partitioned and sorted
        by member ID, so seeded bagging and binning do not depend on the input partitioning. Vectors
        are assembled after the shuffle because they are five times as wide.
        """
        filtered_df = features_df.filter("split != 'unused'")
        row_count, churned, retained = _count_rows_and_classes(filtered_df)
        partitioned_df = filtered_df.repartition(
            _partition_count(row_count), "msno"
        ).sortWithinPartitions("msno")
        df = with_vector(partitioned_df, extra_columns).select(
            "msno", "is_churn", "split", "features"
        )
        return cls(
            checkpoint(df),
            churned,
            retained,
            _partition_count(row_count),
            tuple(extra_columns),
        )

    @classmethod
    def of_examples(cls, examples_df: DataFrame) -> "Sample":
        """Build a sample from (is_churn, slots) rows. Without a `split` column, all rows are used for training."""
        split = F.col("split") if "split" in examples_df.columns else F.lit("train")
        df = checkpoint(
            examples_df.select(
                "is_churn",
                split.alias("split"),
                array_to_vector("slots").alias("features"),
            )
        )
        _, churned, retained = _count_rows_and_classes(df)
        return cls(df, churned, retained, df.rdd.getNumPartitions())

    @property
    def train(self) -> DataFrame:
        """The training split."""
        return self.rows.filter("split = 'train'")

    @property
    def train_size(self) -> int:
        """The number of training rows."""
        return self.churned + self.retained

    @property
    def has_both_classes(self) -> bool:
        """Whether the training split contains both churned and retained members."""
        return self.churned > 0 and self.retained > 0

    def with_validation(
        self, seed: int, fraction: float = VALIDATION_SHARE
    ) -> "Sample":
        """Return a copy with a random fraction of the training rows reassigned to the 'validation' split."""
        is_validation = F.expr("split = 'train'") & (
            member_uniform_hash("validation", seed) < fraction
        )
        df = self.rows.withColumn(
            "split", F.when(is_validation, "validation").otherwise(F.col("split"))
        )
        _, churned, retained = _count_rows_and_classes(df)
        return replace(self, rows=df, churned=churned, retained=retained)


def _count_rows_and_classes(df: DataFrame) -> tuple[int, int, int]:
    return df.selectExpr(
        "count(*)",
        "count_if(split = 'train' AND is_churn = 1)",
        "count_if(split = 'train' AND is_churn = 0)",
    ).first()


def _partition_count(row_count: int) -> int:
    """Derive the partition count from the row count alone.

    Bagging is seeded per partition, so the count must not depend on the cluster.
    """
    return max(
        1,
        math.ceil(math.sqrt(row_count / MIN_PARTITION_ROWS)),
        math.ceil(row_count / MAX_PARTITION_ROWS),
    )

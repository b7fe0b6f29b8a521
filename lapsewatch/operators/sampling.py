"""Class rebalancing and train/test splitting, reproducible for a given seed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.draws import DEFAULT_SEED, member_uniform_hash
from lapsewatch.operators.frames import aggregate_rows

# About one member in fourteen churns, so downsampling retained members to this fraction balances the classes.
RETAINED_SAMPLE_FRACTION = 0.07
TRAIN_FRACTION = 0.7


def is_sampled(
    seed: int = DEFAULT_SEED, retained_share: float = RETAINED_SAMPLE_FRACTION
) -> Column:
    """Return a predicate that selects all churners and a random fraction of retained members."""
    return F.expr("is_churn = 1") | (
        member_uniform_hash("rebalance", seed) < retained_share
    )


def is_held_out(
    seed: int = DEFAULT_SEED, train_fraction: float = TRAIN_FRACTION
) -> Column:
    """Return a predicate that selects the holdout set, a random fraction of all members never used for training."""
    return member_uniform_hash("split", seed) >= train_fraction


def with_split(
    df: DataFrame,
    seed: int = DEFAULT_SEED,
    retained_share: float = RETAINED_SAMPLE_FRACTION,
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Add a `split` column: 'train' or 'test' for sampled members, 'unused' for the rest."""
    sampled_split = F.when(is_held_out(seed, train_fraction), "test").otherwise("train")
    return df.withColumn(
        "split",
        F.when(is_sampled(seed, retained_share), sampled_split).otherwise("unused"),
    )


def calibrate_probability(
    column_name: str, retained_share: float = RETAINED_SAMPLE_FRACTION
) -> Column:
    """Correct a column of churn probabilities for downsampling by scaling the odds by `retained_share`."""
    return F.expr(
        f"{column_name} * {retained_share}D / ({column_name} * {retained_share}D + 1 - {column_name})"
    )


def count_classes_by_stage(df: DataFrame, stages: dict[str, str]) -> DataFrame:
    """Count total, churned and retained members per stage. `stages` maps stage names to SQL conditions."""
    row_specs = [
        {
            "stage": f"'{stage}'",
            "member_count": f"count_if({condition})",
            "churned": f"count_if(({condition}) AND is_churn = 1)",
            "retained": f"count_if(({condition}) AND is_churn = 0)",
        }
        for stage, condition in stages.items()
    ]
    return aggregate_rows(df, row_specs)


def split_sizes(df: DataFrame) -> DataFrame:
    """Compute class counts before and after rebalancing, and for the train and test splits."""
    stages = {
        "joined": "true",
        "sampled": "split != 'unused'",
        "train": "split = 'train'",
        "test": "split = 'test'",
    }
    return count_classes_by_stage(df, stages)

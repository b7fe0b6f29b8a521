"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source first contributes as many full epochs as fit in its target. For the remainder, each document gets
a sampling key, an exponential variate divided by its quality, and documents are selected in key order until
their sizes fill the remaining budget. No source is sorted in a single task: sizes are aggregated per key bucket,
and only the bucket containing the cutoff is examined. The documents themselves are not sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm.columns import SYMBOLS, WORD, unique_column_name
from lapsewatch.llm.lookup import lookup_join
from lapsewatch.sources.scratch import materialize

# Sampling keys are stored as fixed-point logarithms with this scale factor.
_KEY_SCALE = float(1 << 48)
_LEAST_QUALITY, _GREATEST_WEIGHT = 1e-30, 1e30


def word_count(text: Column) -> Column:
    """Return the number of words, or 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def prose_quality_weight(text: Column) -> Column:
    """Return a cheap quality weight: 1 for prose, falling to 0.1 as the symbol ratio reaches 20%."""
    symbol_ratio = F.try_divide(
        F.regexp_count(text, F.lit(f"[!{SYMBOLS}]")), F.length(text)
    )
    return F.greatest(1 - 4.5 * symbol_ratio, F.lit(0.1))


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning `weights` round-robin to the sources in code point order, nulls last."""
    sorted_sources = (
        docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    )
    position_cols = {
        "part": F.spark_partition_id(),
        "row": F.monotonically_increasing_id(),
    }
    numbered = materialize(sorted_sources.withColumns(position_cols))
    # One row per partition, which bounds both the window and the broadcast.
    partition_stats = numbered.groupBy("part").agg(
        F.count("*").alias("rows"), F.max("row").alias("last_row")
    )
    offset = F.sum("rows").over(Window.orderBy("part")) - 1 - F.col("last_row")
    ranked = numbered.join(
        F.broadcast(partition_stats.select("part", offset.alias("shift"))), "part"
    )
    weight_idx = ((F.col("row") + F.col("shift")) % len(weights)).cast("int")
    return ranked.select(
        "source",
        F.lit([float(weight) for weight in weights])[weight_idx].alias("weight"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column,
    quality: Column,
    identity: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add `copies`, the number of times each document is sampled, and its source's `source_size` and `target`.

    The budget is `share` times the total size, allocated according to `weights`, a table of (source, weight).
    Each target is capped at `max_epochs` times its source's size, and the excess goes to the other sources.
    Documents are never split, and the last is included only if that gets closer to the target, so a source
    misses its target by at most half a document. Sampling hashes `identity` and `seed`, so it is deterministic
    across reruns and task retries, and rows with equal identity and quality are included or excluded together.

    A null source is treated like any other. A source without a positive weight contributes nothing. A null
    size counts as 0. Documents whose quality is null, NaN or not positive are sampled last.
    """
    key = log_sampling_key(identity, quality, seed)
    keyed = materialize(
        docs.select(
            "source", key.alias("key"), F.greatest(size, F.lit(0)).alias("size")
        )
    )
    sources = keyed.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    weights = weights.groupBy(F.col("source").alias("weighted")).agg(
        F.max("weight").alias("weight")
    )
    sources = materialize(
        sources.join(weights, F.col("source").eqNullSafe(F.col("weighted")), "left")
    )
    targets = _allocate_targets(sources, share, max_epochs)

    cutoff_col = unique_column_name("_last_key", docs)
    plan = materialize(
        _with_cutoff_keys(targets, keyed).withColumnRenamed("last_key", cutoff_col)
    )
    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sampled = F.coalesce(key <= F.col(cutoff_col), F.lit(False))
    return (
        lookup_join(docs, plan, ["source"])
        .withColumn("copies", full_epochs + sampled.cast("long"))
        .drop(cutoff_col)
    )


def explode_epochs(mixed: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, numbering the copies from 1 in `epoch`."""
    return mixed.withColumn(
        "epoch", F.explode(F.expr("if(copies > 0, sequence(1, copies), array())"))
    )


def log_sampling_key(identity: Column, quality: Column, seed: int) -> Column:
    """Return log(exponential variate / quality) in fixed point. Documents are sampled in ascending key order."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), identity), 12) + 0.5
    ) / float(1 << 52)
    return F.floor(
        F.log(-F.log(uniform) / _clamp_weight(quality, _LEAST_QUALITY)) * _KEY_SCALE
    )


def _clamp_weight(weight: Column, lower: float) -> Column:
    """Clamp a weight between `lower` and _GREATEST_WEIGHT. Null and NaN become `lower`."""
    return F.least(
        F.greatest(F.nanvl(weight.cast("double"), F.lit(lower)), F.lit(lower)),
        F.lit(_GREATEST_WEIGHT),
    )


def _allocate_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Allocate targets by water-filling: raise the size per unit weight until uncapped sources use up the budget."""
    weight = _clamp_weight(F.col("weight"), 0.0)
    cap = F.col("source_size") * max_epochs
    level = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * level)
        remaining_budget = F.sum("source_size") * share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.select(
                "source",
                "source_size",
                "documents",
                F.least(cap, weight * level).alias("target"),
            )
        level = next_level


def _with_cutoff_keys(targets: DataFrame, keyed: DataFrame) -> DataFrame:
    """Return each source's size, target and the inclusive cutoff key of its fractional epoch, if it has one.

    For any quality distribution, log keys have a density of at most 1/e. For a source with n documents, buckets
    of width 4 / sqrt(n) therefore keep both the rows per bucket and the bucket count near sqrt(n).
    """
    remainder = F.try_mod("target", "source_size").alias("remainder")
    budgets = targets.select(
        "source", remainder, (4 * _KEY_SCALE / F.sqrt("documents")).alias("width")
    )
    bucketed = lookup_join(
        keyed, budgets.filter("remainder > 0"), ["source"], "inner"
    ).withColumn("bucket", F.floor(F.col("key") / F.col("width")))

    def remaining_budget_before(sort_col: str) -> Column:
        return F.col("remainder") - (
            F.sum("size").over(Window.partitionBy("source").orderBy(sort_col))
            - F.col("size")
        )

    def sum_sizes_by(df: DataFrame, sort_col: str) -> DataFrame:
        sizes = df.groupBy("source", "remainder", sort_col).agg(
            F.sum("size").alias("size")
        )
        return sizes.withColumn("remainder", remaining_budget_before(sort_col))

    cutoff_buckets = (
        sum_sizes_by(bucketed, "bucket")
        .filter("remainder > 0 AND remainder <= size")
        .drop("size")
    )
    key_sizes = sum_sizes_by(
        lookup_join(
            bucketed, materialize(cutoff_buckets), ["source", "bucket"], "inner"
        ),
        "key",
    )
    max_sampled_key = F.max(
        F.when(F.col("size") < 2 * F.col("remainder"), F.col("key"))
    )
    cutoff_key = F.coalesce(max_sampled_key, F.min("key") - 1).alias("last_key")
    cutoffs = key_sizes.groupBy(F.col("source").alias("cut")).agg(cutoff_key)
    joined = targets.join(cutoffs, F.col("source").eqNullSafe(F.col("cut")), "left")
    return joined.select("source", "source_size", "target", "last_key")

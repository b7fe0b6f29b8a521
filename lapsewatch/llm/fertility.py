"""Document quality rules based on tokeniser fertility.

Public vocabularies were trained on ordinary prose, so low-quality text tokenises abnormally: too few
or too many characters per token, a high byte-fallback rate, or low token diversity.
Typical values vary by language and script, so each has its own bands (accepted ranges).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm import text_measures
from lapsewatch.llm.columns import text_or_empty
from lapsewatch.llm.lookup import lookup_join
from lapsewatch.llm.vocabularies import (
    MULTILINGUAL_BYTE_RANKS,
    SENTENCE_PIECES,
    read_vocabulary,
)
from lapsewatch.llm.workers import with_computed_columns
from lapsewatch.sources.scratch import materialize

VOCABULARIES = (SENTENCE_PIECES, MULTILINGUAL_BYTE_RANKS)

# Entropy grows with text length up to about this many tokens, so it is normalized by its maximum possible value.
_ENTROPY_PLATEAU = 256

# Fallback bands for scripts with too few documents: (min chars per token, max chars per token, max fallback share,
# min evenness). The bounds are well outside the values for prose in each script's languages under both VOCABULARIES.
_FIXED_BANDS = {
    ("Latin",): (0.9, 7.0, 0.5, 0.6),
    ("Cyrillic",): (0.9, 5.0, 0.5, 0.55),
    ("Greek", "Arabic", "Hebrew", "Tamil", "Thai"): (0.6, 3.0, 0.6, 0.42),
    ("Devanagari",): (0.55, 3.0, 0.75, 0.42),
    ("Bengali",): (0.3, 3.0, 1.0, 0.38),
    ("Han", "Hangul", "Katakana", "Hiragana"): (0.4, 3.0, 0.85, 0.55),
}
_ANY_SCRIPT_BANDS = (0.2, 7.0, 1.0, 0.3)


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for the base rule and for how far fertility metrics may deviate from the group median.

    A band extends from the median by `spreads` interquartile ranges or the metric's margin, whichever is larger.
    The margins prevent overly narrow bands on uniform or heavily duplicated corpora. The margin for
    characters per token is a fraction of the median. Metrics are noisy for short texts, so a value may fall
    outside its band by up to `noise * value / sqrt(n_tokens)`.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    spreads: float = 3.0
    chars_per_token_margin: float = 0.1
    fallback_margin: float = 0.1
    evenness_margin: float = 0.1
    noise: float = 0.5
    min_group_documents: int = 30


def measure_texts(
    docs: DataFrame, vocabulary_files: Sequence[str] = VOCABULARIES
) -> DataFrame:
    """Add counts over the full `text`, its dominant `script`, and a `fertility` array with one entry per vocabulary.

    `n_words` and `word_chars` count words and their code points, `n_symbols` counts characters in SYMBOLS,
    `n_dup_lines` counts non-blank lines that duplicate an earlier line, and `n_repeat_words` counts words in
    repeated 8-grams. Each fertility entry has `n_tokens`, `chars_per_token`, `fallback_share` and
    `entropy` in bits, computed over words only. All metrics are 0 for null or blank text.
    """
    files = [
        (read_vocabulary(path), path.endswith(".tiktoken")) for path in vocabulary_files
    ]
    broadcast_files = docs.sparkSession.sparkContext.broadcast(files)

    def measure_batch(texts: pa.Array) -> dict:
        return text_measures.measure(
            texts, [text_measures.vocabulary(*file) for file in broadcast_files.value]
        )

    schema = f"{text_measures.COUNTS_SCHEMA}, fertility array<{text_measures.FERTILITY_SCHEMA}>"
    return with_computed_columns(docs, text_or_empty("text"), measure_batch, schema)


def apply_quality_rules(
    docs: DataFrame,
    vocabulary_files: Sequence[str] = VOCABULARIES,
    limits: QualityLimits = QualityLimits(),
) -> DataFrame:
    """Return `doc_id`, `lang`, the `measure_texts` columns, `base_failed`, `out_of_band` and `kept` for each row.

    The base rule rejects texts that are too short or too repetitive, including null and empty texts.
    Bands are fitted per language and script on all documents that pass it; a null language is its own
    group. Groups with too few documents fall back to script-level bands, and scripts with too few fall back
    to wide fixed bands suited to the default vocabularies. `out_of_band` lists the metrics that are outside
    their band for any vocabulary. A document is kept if it passes the base rule and that list is empty.
    Duplicate rows are counted separately.
    """
    stats_df = measure_texts(
        docs.select("doc_id", "lang", "text"), vocabulary_files
    ).drop("text")
    too_repetitive = 100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col(
        "n_words"
    )
    stats_df = materialize(
        stats_df.withColumn(
            "base_failed", (F.col("n_words") < limits.min_words) | too_repetitive
        )
    )
    metrics = [
        _fertility_metrics(F.col("fertility")[i]) for i in range(len(vocabulary_files))
    ]

    joined_df = lookup_join(
        stats_df,
        _fit_bands(stats_df.filter("NOT base_failed"), metrics, limits),
        ["lang", "script"],
    )

    def flag_outlier(name: str) -> Column:
        is_outlier = F.lit(False)
        for i, values in enumerate(metrics):
            tolerance = F.try_divide(
                limits.noise * values[name], F.sqrt(F.col("fertility")[i].n_tokens)
            )
            is_outlier |= ~values[name].between(
                F.col(f"low_{name}_{i}") - tolerance,
                F.col(f"high_{name}_{i}") + tolerance,
            )
        return F.when(is_outlier, name)

    flagged_df = joined_df.select(
        *stats_df.columns,
        F.array_compact(F.array(*map(flag_outlier, metrics[0]))).alias("out_of_band"),
    )
    return flagged_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("out_of_band") == 0)
    )


def _fertility_metrics(fertility: Column) -> dict[str, Column]:
    max_entropy = F.log2(
        F.greatest(F.least(fertility.n_tokens, F.lit(_ENTROPY_PLATEAU)), F.lit(2))
    )
    return {
        "chars_per_token": fertility.chars_per_token,
        "fallback_share": fertility.fallback_share,
        "evenness": fertility.entropy / max_entropy,
    }


def _fixed_band(n_vocabularies: int) -> Column:
    """Return the fixed bounds for a row's `script`, with the same schema as a fitted band."""

    def build_band(
        min_chars: float, max_chars: float, max_fallback: float, min_evenness: float
    ) -> Column:
        metric_bounds = {
            "chars_per_token": {"low": min_chars, "high": max_chars},
            "fallback_share": {"low": 0.0, "high": max_fallback},
            "evenness": {"low": min_evenness, "high": float("inf")},
        }
        fields = product(range(n_vocabularies), metric_bounds, ("low", "high"))
        return F.struct(
            *(
                F.lit(metric_bounds[name][side]).alias(f"{side}_{name}_{i}")
                for i, name, side in fields
            )
        )

    cases = (
        F.when(F.col("script").isin(*scripts), build_band(*bounds))
        for scripts, bounds in _FIXED_BANDS.items()
    )
    return F.coalesce(*cases, build_band(*_ANY_SCRIPT_BANDS))


def _fit_bands(
    valid_df: DataFrame, metrics: list[dict[str, Column]], limits: QualityLimits
) -> DataFrame:
    """Compute bounds for every metric and vocabulary, grouped by language and script."""
    # Rounding reduces the exact percentile's state to a small histogram, which is aggregated before the shuffle.
    quartiles = {
        (name, f"{name}_{i}"): F.percentile(
            F.rint(value * 100) / 100, [0.25, 0.5, 0.75]
        )
        for i, values in enumerate(metrics)
        for name, value in values.items()
    }
    bounds = {}
    for name, column in quartiles:
        q1, median, q3 = (F.col(column)[i] for i in range(3))
        margin = {
            "chars_per_token": median * limits.chars_per_token_margin,
            "fallback_share": F.lit(limits.fallback_margin),
            "evenness": F.lit(limits.evenness_margin),
        }[name]
        half_width = F.greatest(limits.spreads * (q3 - q1), margin)
        bounds[f"low_{column}"] = (
            F.lit(0.0) if name == "fallback_share" else median - half_width
        )
        bounds[f"high_{column}"] = (
            F.lit(float("inf")) if name == "evenness" else median + half_width
        )

    def fit_by_group(name: str, *keys: str) -> DataFrame:
        aggregates = (
            aggregate.alias(column) for (_, column), aggregate in quartiles.items()
        )
        summary_df = valid_df.groupBy(*keys).agg(
            F.count("*").alias("documents"), *aggregates
        )
        band = F.struct(*(bound.alias(column) for column, bound in bounds.items()))
        return summary_df.select(
            *keys,
            F.when(F.col("documents") >= limits.min_group_documents, band).alias(name),
        )

    # The set of scripts is fixed, so the broadcast size is bounded.
    bands_df = fit_by_group("own", "lang", "script").join(
        F.broadcast(fit_by_group("shared", "script")), "script"
    )
    resolved_band = F.coalesce("own", "shared", _fixed_band(len(metrics)))
    return materialize(
        bands_df.withColumn("band", resolved_band).select("lang", "script", "band.*")
    )

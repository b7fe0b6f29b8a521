"""Weakly supervised PII detection and masking, using only built-in Spark functions.

Regex patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. No
hand-labelled spans are needed. Expectation-maximisation estimates each labeler's reliability from the votes
over the whole corpus and jointly trains a logistic span classifier on the posteriors (following Raykar
et al., "Learning from Crowds"). Fitting shuffles only vote pattern counts; inference needs no shuffle.
"""

import operator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.arrays import sigmoid
from lapsewatch.llm.columns import let, prefix_scan, text_or_empty
from lapsewatch.llm.pii_labelers import KINDS, PiiKind, labeler_votes, span_features

CERTAIN_KINDS = tuple(kind.name for kind in KINDS if kind.valid)
KIND_NAMES = tuple(kind.name for kind in KINDS)

# Context window on each side of a candidate, truncated at the adjacent candidate of the same kind.
CONTEXT_CHARS = 40

# Name of the labeler that votes against a candidate unless the other labelers' net vote is positive.
UNSUPPORTED = "unsupported"

# Prior labeler reliability and its pseudo-count. Estimates are clipped to stay better than chance.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.85, 20
_RELIABILITY_RANGE = (0.6, 0.99)
_PENALTY = 0.05
_ITERATIONS = 60


@dataclass(frozen=True)
class SpanModel:
    """Estimated accuracy of each labeler, and classifier weights for each PII kind and feature."""

    reliabilities: dict[str, float]
    weights: dict[str, float]

    def probability(self, span: Column) -> Column:
        """Return the probability that a candidate is PII, given its kind, features and votes."""
        vote_weights = F.lit(
            [
                float(np.log(accuracy / (1 - accuracy)))
                for accuracy in self.reliabilities.values()
            ]
        )
        weighted_votes = F.zip_with(
            _span_votes(span), vote_weights, lambda vote, weight: vote * weight
        )
        kind_weights = F.map_from_arrays(
            F.lit(list(KIND_NAMES)), F.lit([self.weights[kind] for kind in KIND_NAMES])
        )
        log_odds = F.aggregate(
            weighted_votes, kind_weights[span.kind], lambda acc, x: acc + x
        )
        for name, feature in span_features(span).items():
            log_odds += self.weights[name] * feature.cast("int")
        return 1 / (1 + F.exp(-log_odds))


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Fit the model on all candidate spans in `text`, or return the prior model if there are none.

    Collects one row per combination of kind, votes and features, regardless of corpus size.
    """
    span = F.col("span")
    features = span_features(span)
    spans_df = docs.select(
        F.explode_outer(let(text_or_empty("text"), _find_candidate_spans)).alias("span")
    ).filter(span.isNotNull())
    patterns_df = spans_df.select(
        span.kind,
        _span_votes(span).alias("votes"),
        F.array(*features.values()).alias("features"),
    )
    rows = sorted(
        patterns_df.toDF("kind", "votes", "features")
        .groupBy("kind", "votes", "features")
        .count()
        .collect()
    )

    labeler_names = [*labeler_votes(span), UNSUPPORTED]
    feature_names = [*KIND_NAMES, *features]
    feature_vectors = [
        [row.kind == kind for kind in KIND_NAMES] + row.features for row in rows
    ]
    reliabilities, weights = expectation_maximisation(
        votes=np.array([row.votes for row in rows], float).reshape(
            -1, len(labeler_names)
        ),
        features=np.array(feature_vectors, float).reshape(-1, len(feature_names)),
        certain=np.array([row.kind in CERTAIN_KINDS for row in rows], bool),
        counts=np.array([row["count"] for row in rows], float),
    )
    return SpanModel(
        dict(zip(labeler_names, reliabilities.tolist(), strict=True)),
        dict(zip(feature_names, weights.tolist(), strict=True)),
    )


def expectation_maximisation(
    votes: np.ndarray, features: np.ndarray, certain: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate labeler reliabilities and classifier weights from distinct patterns and their counts.

    The L2 penalty scales with the candidate count, so the classifier cannot override the labelers at any corpus size.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    weights = np.zeros(features.shape[1])
    sample_weights = counts / max(counts.sum(), 1)
    for _ in range(_ITERATIONS):
        vote_log_odds = votes @ np.log(reliabilities / (1 - reliabilities))
        posterior = np.where(certain, 1.0, sigmoid(features @ weights + vote_log_odds))

        correct_votes = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        smoothed = (correct_votes + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        reliabilities = smoothed.clip(*_RELIABILITY_RANGE)

        predicted = sigmoid(features @ weights)
        gradient = (
            sample_weights * (predicted - posterior)
        ) @ features + _PENALTY * weights
        hessian = features.T * (
            sample_weights * predicted * (1 - predicted)
        ) @ features + _PENALTY * np.eye(len(weights))
        weights -= np.linalg.solve(hessian, gradient)
    return reliabilities, weights


def find_spans(docs: DataFrame, model: SpanModel, threshold: float = 0.5) -> DataFrame:
    """Add a `spans` column with the PII in the full `text` as (start, end, kind, probability), ordered by position.

    Offsets are zero-based code point positions, with an exclusive end. Valid spans of CERTAIN_KINDS are
    always kept, even if they overlap. Any other span is kept if its probability exceeds `threshold` and no
    other span contains it. Null or empty text has no spans. All rows are preserved, including duplicates,
    and an existing `spans` column is replaced.
    """

    def score_span(span: Column) -> Column:
        is_certain = span.kind.isin(*CERTAIN_KINDS)
        probability = F.when(is_certain, 1.0).otherwise(model.probability(span))
        fields = (span[name].alias(name) for name in ("start", "end", "kind"))
        scored_span = F.struct(*fields, probability.alias("probability"))
        return F.struct(
            span.start,
            -span.end,
            (~is_certain).alias("optional"),
            scored_span.alias("span"),
        )

    def drop_nested_spans(sorted_spans: Column) -> Column:
        def filter_by_max_end(max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda candidate, i: ~candidate.optional
                | (candidate.span.end > max_ends[i]),
            )

        return let(_running_max_end(sorted_spans.span.end), filter_by_max_end).span

    candidates = F.transform(
        let(text_or_empty("text"), _find_candidate_spans), score_span
    )
    accepted = F.filter(
        candidates,
        lambda candidate: ~candidate.optional
        | (candidate.span.probability > threshold),
    )
    return docs.withColumn("spans", let(F.sort_array(accepted), drop_nested_spans))


def mask_spans(docs: DataFrame) -> DataFrame:
    """Replace each of the `spans` in `text` with a placeholder for its kind, such as [EMAIL].

    Overlapping spans are merged and use the first span's kind. Null text and text without spans are unchanged.
    """

    # UTF-32 is fixed-width, so slicing needs no scan. Prepending a BOM preserves a leading U+FEFF in the slice.
    def slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
        with_bom = F.concat(
            F.lit(b"\x00\x00\xfe\xff"),
            F.substring(utf32, 4 * start + 1, 4 * (end - start)),
        )
        return F.decode(with_bom, "UTF-32")

    def apply_masks(utf32: Column, max_ends: Column) -> Column:
        def mask_segment(span: Column, i: Column) -> Column:
            mask = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(
                span.start >= max_ends[i],
                F.concat(slice_utf32(utf32, max_ends[i], span.start), mask),
            )

        suffix = slice_utf32(
            utf32, F.element_at(max_ends, -1), F.length(text_or_empty("text"))
        )
        return F.concat(F.array_join(F.transform("spans", mask_segment), ""), suffix)

    utf32_text = F.encode(text_or_empty("text"), "UTF-32")
    masked_text = let(
        utf32_text,
        lambda utf32: let(
            _running_max_end(F.col("spans").end),
            lambda max_ends: apply_masks(utf32, max_ends),
        ),
    )
    return docs.withColumn(
        "text", F.when(F.size("spans") > 0, masked_text).otherwise(F.col("text"))
    )


def _running_max_end(ends: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(F.concat(F.array(F.lit(0)), ends), F.greatest)


def _span_votes(span: Column) -> Column:
    def append_unsupported_vote(votes: Column) -> Column:
        is_supported = span.kind.isin(*CERTAIN_KINDS) | (
            F.aggregate(votes, F.lit(0), lambda acc, x: acc + x) > 0
        )
        return F.concat(votes, F.array(F.when(is_supported, 0).otherwise(-1)))

    return let(F.array(*labeler_votes(span).values()), append_unsupported_vote)


def _find_candidate_spans(text: Column) -> Column:
    def match_all_kinds(has_digit: Column) -> Column:
        def passes_prefilter(kind: PiiKind) -> Column:
            return has_digit if kind.needs == "0" else text.contains(kind.needs)

        return F.concat(
            *(
                F.when(
                    passes_prefilter(kind), _find_kind_matches(text, kind)
                ).otherwise(F.array())
                for kind in KINDS
            )
        )

    return let(text.rlike("[0-9]"), match_all_kinds)


def _find_kind_matches(text: Column, kind: PiiKind) -> Column:
    """Find candidate spans of one kind, deriving offsets from the lengths of the matches and the gaps between them."""

    def build_spans(values: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return F.struct(
                F.lit(kind.name).alias("kind"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(segment_lengths, operator.add), build_span)

    def build_spans_or_empty(values: Column) -> Column:
        spans = let(F.split(text, kind.pattern), lambda gaps: build_spans(values, gaps))
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    matches = let(
        F.regexp_extract_all(text, F.lit(kind.pattern), 0), build_spans_or_empty
    )
    return (
        F.filter(matches, lambda span: kind.valid(span.value))
        if kind.valid
        else matches
    )

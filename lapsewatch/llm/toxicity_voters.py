"""Lexicon and regex labelling functions (voters) for toxicity, and term extraction for batches of texts."""

import sys
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapsewatch.llm.arrays import (
    TextSegments,
    unique_counts,
    flatten_segments,
    concat_ranges,
    split_words,
)

# Abusive words by category and language. Each list is one voter; the label model estimates its accuracy.
LEXICONS = {
    "intellect": "cretin dimwit dumb dumbass halfwit idiot idiotic idiots imbecile moron moronic morons stupid",
    "contempt": "despicable disgusting pathetic repulsive revolting useless vile worthless",
    "name_calling": "clown coward creep freak jerk loser losers lowlife weirdo",
    "dehumanising": "cockroaches filth parasites scum scumbag subhuman trash vermin",
    "profanity": "arsehole asshole bastard bitch bullshit dickhead fuck fucked fucker fucking shit wanker",
    "german": "abschaum arschloch depp drecksau dummkopf hurensohn mistkerl trottel versager vollidiot wichser",
    "french": "abruti connard connasse crétin débile enfoiré imbécile ordure salaud salope",
    "spanish": "cabrón escoria estúpida estúpido gilipollas idiota imbécil mierda pendejo",
}

# Abusive phrases in RE2 syntax, matched case-insensitively. Each pattern is one voter.
PATTERNS = {
    "personal_attack": r"you(?: are|'re)(?: an?| so| such an?)? (?:disgrace|dumb|fool|idiot|joke|stupid|ugly|useless)",
    "threat": r"(?:i|we)(?: will|'ll|'m gonna| am going to) (?:beat|destroy|hurt|kill|shoot|stab) you",
    "death_wish": r"kill yourself|go die|drop dead|hope you die|deserves? to die",
    "dismissal": r"shut up|go to hell|piss off|screw you|nobody likes you|halt die fresse|ta gueule",
    "exclusion": r"go back to (?:where you came from|your country)|(?:your|their) kind (?:is|are) not welcome",
    "masked_word": r"f[*#@]{1,2}c?k|sh[*1!]t|b[*1!]tch|a[*$]{2}hole|id[1!]ot|idi0t|stup[1!]d|m0r[o0]n",
}

# Words longer than these lengths also yield their prefixes as stems, which cover inflections and compounds.
STEM_LENGTHS = (4, 5, 7)


def extract_terms(
    texts: pa.Array, vocabulary: Sequence[str] | None = None
) -> TextSegments:
    """Return the distinct terms of each text: lowercased alphanumeric tokens and their stems, such as "idio*".

    If `vocabulary` is given, only its terms are returned, indexed by their position in it.
    """
    words = split_words(texts)
    tokens = flatten_segments(
        pc.split_pattern_regex(pc.utf8_lower(words.distinct), r"[^\pL\pM\pN]+")
    )
    stems = (
        pc.utf8_replace_slice(tokens.distinct, length, sys.maxsize, "*")
        for length in STEM_LENGTHS
    )
    forms = pa.concat_arrays([tokens.distinct, *stems])
    distinct_terms = (
        forms.unique() if vocabulary is None else pa.array(vocabulary, forms.type)
    )
    term_id_lookup = (
        pc.index_in(forms, distinct_terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(1 + len(STEM_LENGTHS), -1)
        .T
    )
    is_long_enough = pc.utf8_length(tokens.distinct).to_numpy()[:, None] > (
        0,
        *STEM_LENGTHS,
    )
    token_idx, form_idx = np.nonzero(
        (is_long_enough & (term_id_lookup >= 0))[tokens.index]
    )

    counts = np.bincount(tokens.text[token_idx], minlength=len(words.distinct))
    matched_idx = np.flatnonzero(counts[words.index])
    lengths = counts[words.index[matched_idx]]
    starts = (np.cumsum(counts) - counts)[words.index[matched_idx]]
    term_ids = term_id_lookup[tokens.index[token_idx], form_idx][
        concat_ranges(starts, lengths)
    ]
    packed_pairs, _ = unique_counts(
        (words.text[matched_idx] << 32).repeat(lengths) | term_ids
    )
    return TextSegments(packed_pairs >> 32, packed_pairs & 0xFFFFFFFF, distinct_terms)


def find_features(
    texts: pa.Array, vocabulary: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (text, feature) index pairs. Feature indices cover PATTERNS first, then the vocabulary."""
    terms = extract_terms(texts, vocabulary)
    packed_pairs = [(terms.text << 32) | (terms.index + len(PATTERNS))]

    def find_matches(strings: pa.Array, pattern: str) -> np.ndarray:
        is_match = pc.match_substring_regex(
            strings, rf"\b(?:{pattern})", ignore_case=True
        )
        return np.flatnonzero(is_match.to_numpy(zero_copy_only=False))

    candidate_idx = find_matches(texts, "|".join(PATTERNS.values()))
    candidates = texts.take(candidate_idx)
    packed_pairs += [
        (candidate_idx[find_matches(candidates, pattern)] << 32) | i
        for i, pattern in enumerate(PATTERNS.values())
    ]
    packed_pairs = np.sort(np.concatenate(packed_pairs))
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def compute_votes(texts: pa.Array, lexicons: Mapping[str, Sequence[str]]) -> np.ndarray:
    """Return a bitmask of the voters that match each text. Bits cover PATTERNS first, then the lexicons."""
    mask_by_term: dict[str, int] = {}
    for voter, terms in enumerate(lexicons.values(), start=len(PATTERNS)):
        for term in terms:
            mask_by_term[term] = mask_by_term.get(term, 0) | 1 << voter
    feature_masks = np.array(
        [*(1 << voter for voter in range(len(PATTERNS))), *mask_by_term.values()],
        np.int64,
    )
    text_idx, feature_idx = find_features(texts, list(mask_by_term))
    votes = np.zeros(len(texts), np.int64)
    np.bitwise_or.at(votes, text_idx, feature_masks[feature_idx])
    return votes

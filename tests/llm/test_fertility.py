"""Tests for the quality rules: counts against a reference implementation, and bands on a two-script corpus."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from lapsewatch.llm import queries, text_measures
from lapsewatch.llm.fertility import apply_quality_rules
from lapsewatch.llm.vocabularies import SENTENCE_PIECES, read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    make_dataframe,
    make_documents,
    prose,
    split_words,
    write_corpus,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
TO_GREEK = str.maketrans("abdefghiklmnopqrstuvw", "αβδεφγηικλμνοπθρστυψω")


def counts_of(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def measure_texts(texts: list[str]) -> dict:
    return text_measures.measure(
        pa.array(texts),
        [text_measures.vocabulary(read_vocabulary(SENTENCE_PIECES), False)],
    )


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a a a a ", "é#", "\n", " ", "\r"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_counts_match_reference_and_do_not_leak_between_texts(texts):
    result = measure_texts(texts)
    assert list(zip(*(result[name] for name in COUNT_COLUMNS), strict=True)) == list(
        map(counts_of, texts)
    )


def test_fertility_matches_per_word_tokenization():
    model = SentencePieceProcessor(model_proto=read_vocabulary(SENTENCE_PIECES))
    texts = ["the cat and the hat", "ꙮ 𓀀𓀁 runes ᚠᚢ", "Привет, мир! ok", "12 34"]
    result = measure_texts(texts)
    for text, (fertility,) in zip(texts, result["fertility"], strict=True):
        ids = [token for word in text.split() for token in model.encode(word)]
        entropy = -sum(
            count / len(ids) * math.log2(count / len(ids))
            for count in Counter(ids).values()
        )
        n_chars = len(text.replace(" ", ""))
        n_fallbacks = sum(map(model.is_byte, ids))
        assert fertility == pytest.approx(
            (len(ids), n_chars / len(ids), n_fallbacks / len(ids), entropy)
        )
    assert result["script"].to_pylist() == ["Latin", "Latin", "Cyrillic", "Common"]


def test_bands_are_fitted_per_language_and_script(spark):
    rng = random.Random(5)
    clean_texts = [prose(rng, rng.randint(25, 400)) for _ in range(100)]
    rows = [
        *make_documents([*clean_texts[:60], prose(rng, 30_000)]),
        *(
            make_document(100 + i, text.translate(TO_GREEK), lang="el")
            for i, text in enumerate(clean_texts[60:])
        ),
        make_document(150, clean_texts[0], lang=None),
        make_document(200, " ".join(f"x{rng.getrandbits(64):x}" for _ in range(100))),
        make_document(
            201, " ".join(f"{word}𓀀" for word in clean_texts[1].split()), lang="rare"
        ),
        make_document(
            202, " ".join(rng.choices(["ba", "den", "fi", "ko", "no"], k=300))
        ),
        *make_documents(EDGE_CASE_TEXTS, 300),
        *[make_document(None, "short", lang=None)] * 2,
    ]
    result = apply_quality_rules(
        make_dataframe(spark, rows, clashing="kept script n_words")
    ).collect()
    assert Counter(
        (row.doc_id, *(row[name] for name in COUNT_COLUMNS)) for row in result
    ) == Counter((doc_id, *counts_of(text)) for doc_id, text, *_ in rows)
    assert {row.doc_id for row in result if row.kept} == {
        *range(61),
        *range(100, 140),
        150,
    }
    assert {row.doc_id for row in result if row.base_failed} == {
        *range(300, 300 + len(EDGE_CASE_TEXTS)),
        None,
    }
    reasons = {row.doc_id: row.out_of_band for row in result}
    assert (
        "chars_per_token" in reasons[200]
        and "fallback_share" in reasons[201]
        and "evenness" in reasons[202]
    )


def test_rejects_low_quality_text_in_scripts_with_too_few_documents_to_fit_bands(spark):
    rng = random.Random(7)
    # Both the clean and the corrupted texts are synthetic.
    clean_text = prose(rng, 200)
    repetitive_text = " ".join(rng.choices(["ba", "den", "fi", "ko", "no"], k=300))
    latin_texts = [
        clean_text,
        repetitive_text,
        " ".join(f"{word}𓀀𓀁𓀂𓀃" for word in clean_text.split()),
    ]
    non_alpha_text = " ".join(rng.choices(["0", "1", "-", "+"], k=300))
    texts = [
        *latin_texts,
        *(text.translate(TO_GREEK) for text in latin_texts),
        non_alpha_text,
    ]
    result = sorted(
        apply_quality_rules(make_dataframe(spark, make_documents(texts))).collect()
    )
    assert [row.script for row in result] == [*["Latin"] * 3, *["Greek"] * 3, "Common"]
    assert not any(row.base_failed for row in result)
    assert [row.doc_id for row in result if row.kept] == [0, 3]
    assert all("evenness" in result[i].out_of_band for i in (1, 4, 6))
    assert all(
        {"chars_per_token", "fallback_share"} <= set(result[i].out_of_band)
        for i in (2, 5)
    )


@pytest.mark.parametrize(
    "texts",
    [[], [None], [prose(random.Random(6), 50)]],
    ids=["empty", "null", "single"],
)
def test_keeps_clean_text_when_corpus_is_too_small_to_fit_bands(spark, tmp_path, texts):
    result_df = queries.fertility_verdicts(
        spark, write_corpus(tmp_path, documents=make_documents(texts))
    )
    assert [row.kept for row in result_df.collect()] == [
        text is not None for text in texts
    ]

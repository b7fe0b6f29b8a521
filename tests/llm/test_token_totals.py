"""Tests for token counts and incremental totals across updates, replayed batches, write failures and compaction."""

import pytest
import tiktoken

from lapsewatch.errors import InvalidInputError
from lapsewatch.llm.token_totals import (
    TokenTotals,
    count_tokens,
    deltas_for_deletes,
    deltas_for_inserts,
    deltas_for_updates,
    tokenizer_version,
)
from lapsewatch.llm.vocabularies import (
    BYTE_RANKS,
    MULTILINGUAL_BYTE_RANKS,
    SPLIT_PATTERN,
    parse_ranks,
    read_vocabulary,
)
from lapsewatch.sources import store
from lapsewatch.sources.scratch import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, make_dataframe, make_documents
from tests.support import assert_same_rows, stop_while_writing


def test_token_counts_match_tiktoken_for_each_vocabulary(spark):
    texts = [*EDGE_CASE_TEXTS, "many words " * 50_000]
    vocab_paths = (BYTE_RANKS, MULTILINGUAL_BYTE_RANKS)
    expected = []
    for path in vocab_paths:
        ranks = parse_ranks(read_vocabulary(path))
        encoding = tiktoken.Encoding(
            "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        version = tokenizer_version(path)
        expected += [
            (doc_id, version, len(encoding.encode_ordinary(text or "")))
            for doc_id, text in enumerate(texts)
        ]
    token_counts = count_tokens(
        make_dataframe(spark, make_documents(texts), clashing="tokenizer n_tokens"),
        vocab_paths,
    )
    assert_same_rows(
        token_counts.select("doc_id", "tokenizer", "n_tokens").collect(), expected
    )
    assert count_tokens(make_dataframe(spark, [])).collect() == []


def test_each_batch_is_applied_exactly_once(spark, tmp_path, monkeypatch):
    def make_counts(*rows: tuple):
        return create_small_dataframe(
            spark, rows, "source string, lang string, tokenizer string, n_tokens long"
        )

    monkeypatch.setattr(store, "COMPACT_AFTER", 3)
    totals = TokenTotals(spark, str(tmp_path / "totals"))
    assert (
        totals.commit("nothing", deltas_for_inserts(make_counts()))
        and totals.read().collect() == []
    )

    page = ("web", "en", "v1", 10)
    book = ("books", "de", "v1", 7)
    unknown = (None, None, "v1", None)
    inserts = deltas_for_inserts(make_counts(page, page, page, book, unknown))
    deletes = deltas_for_deletes(make_counts(book))
    assert totals.commit("load", inserts)
    with stop_while_writing("totals"):
        totals.commit("removal", deletes)
    assert totals.read().count() == 3
    assert totals.commit("removal", deletes)
    assert totals.commit(
        "recount",
        deltas_for_updates(
            make_counts(page, page),
            make_counts(("web", "en", "v1", 4), ("web", "en", "v2", 9)),
        ),
    )

    reopened = TokenTotals(spark, str(tmp_path / "totals"))
    assert not reopened.commit("load", inserts)
    with pytest.raises(InvalidInputError, match="load"):
        reopened.commit("load", deletes)
    expected = [
        ("web", "en", "v1", 2, 14),
        ("web", "en", "v2", 1, 9),
        (None, None, "v1", 1, 0),
    ]
    assert_same_rows(reopened.read().collect(), expected)

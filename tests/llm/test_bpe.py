"""Tests for byte-level BPE: parity with tiktoken and the reference merge algorithm, and round trips."""

import codecs
import hashlib
import random
import struct
import sys

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm import bpe, queries
from lapsewatch.llm.splitting import split_texts
from lapsewatch.llm.transducers import (
    START_STATE,
    MergeTransducer,
    StreamDecoder,
    apply_bpe_merges,
    build_token_table,
)
from lapsewatch.llm.vocabularies import (
    BYTE_RANKS,
    SPLIT_PATTERN,
    parse_ranks,
    read_vocabulary,
)
from lapsewatch.sources.scratch import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    make_dataframe,
    make_documents,
    prose,
    write_corpus,
)

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
UTF8_BOUNDARY_BYTES = b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf1\xf4\xff"


@pytest.fixture(scope="module")
def ranks():
    return parse_ranks(read_vocabulary(BYTE_RANKS))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_documents_match_tiktoken_ids_and_round_trip(spark, tmp_path, library):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(random.Random(1), 20_000),
        "a" * 20_001,
        "=" * 3_000,
        "🙂" * 3_000,
    ]
    rows = [
        *make_documents(texts),
        make_document(None, "no id"),
        make_document(3, "word"),
    ]

    def build_expected_row(doc_id, text, *_) -> tuple:
        ids = library.encode_ordinary(text or "")
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(data).hexdigest()
                for data in (packed, (text or "").encode())
            ),
        )

    result = queries.bpe_round_trip(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert list(map(tuple, result)) == [build_expected_row(*row) for row in rows]


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(kind):
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    class_encoding = tiktoken.Encoding(
        "kind", pat_str=kind, mergeable_ranks=SINGLE_BYTES, special_tokens={}
    )
    [pieces] = split_texts(pa.array([text]), regex.compile(kind))
    assert not set(pieces.to_pylist()) ^ set(
        bytes(class_encoding.encode_ordinary(text)).decode()
    )


def test_encoding_matches_tiktoken_for_recent_unicode_letters_and_digits(library):
    texts = [
        f"it{character}'s 1{character}'ll"
        for character in "\u088f\ua7ce\U00011de0\U000323b0"
    ]
    ids = bpe.text_encoder(read_vocabulary(BYTE_RANKS)).encode(pa.array(texts))
    assert ids.to_pylist() == list(map(library.encode_ordinary, texts))


def test_encode_and_decode_overwrite_output_columns_and_preserve_others(spark):
    docs_df = make_dataframe(
        spark, make_documents(EDGE_CASE_TEXTS), clashing="token_ids decoded _fields"
    )
    rows = bpe.decode(bpe.encode(docs_df)).collect()
    assert [(row.decoded, row["_fields"]) for row in rows] == [
        (text or "", "mine") for text in EDGE_CASE_TEXTS
    ]
    assert (
        bpe.encode(make_dataframe(spark, make_documents([None]))).first().token_ids
        == []
    )
    assert bpe.decode(bpe.encode(make_dataframe(spark, []))).collect() == []


def test_invalid_ids_decode_to_replacement_character(spark, ranks):
    id_lists = [
        None,
        [],
        [ranks[b"a"], None, -7, 10**12],
        [ranks[b"\xe2"], ranks[b"\x82"]],
    ]
    decoded = bpe.decode(
        create_small_dataframe(
            spark, [(ids,) for ids in id_lists], "token_ids array<bigint>"
        )
    ).collect()
    assert [row.decoded for row in decoded] == ["", "", "a\ufffd\ufffd\ufffd", "\ufffd"]


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.text(
            st.sampled_from(" \n'sdlt1.é")
            | st.characters(exclude_categories=["Cs", "Cn"])
        ),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(library, texts):
    encoded = bpe.text_encoder(read_vocabulary(BYTE_RANKS)).encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(library.encode_ordinary, texts))


@pytest.mark.parametrize("seed", range(4))
def test_transducer_matches_reference_merges_with_random_ranks_and_table_overflow(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(90)
    )
    ranks = SINGLE_BYTES | {token: rank for rank, token in enumerate(tokens, start=256)}
    pieces = [bytes(rng.choices(b"abc", k=rng.randint(0, 40))) for _ in range(200)]
    encoded = MergeTransducer(ranks, max_arcs=200).encode(pa.array(pieces))
    assert encoded.to_pylist() == [
        [ranks[token] for token in apply_bpe_merges(piece, ranks)] for piece in pieces
    ]


def test_tokens_are_emitted_with_bounded_lookahead(ranks):
    transducer = MergeTransducer(ranks)
    state = START_STATE
    tokens = build_token_table(ranks)
    emitted_bytes = 0
    for offset, byte in enumerate(
        b"a" * 500 + b"-" * 500 + prose(random.Random(2), 300).replace(" ", "").encode()
    ):
        state, emitted = transducer.step(state, byte)
        emitted_bytes += sum(
            len(tokens[token]) for (token,) in struct.iter_unpack("<I", emitted)
        )
        assert offset - emitted_bytes < 256


@given(st.lists(st.lists(st.sampled_from(UTF8_BOUNDARY_BYTES), max_size=4)))
def test_stream_decoder_is_independent_of_chunk_boundaries(chunks):
    decoder = StreamDecoder(build_token_table(SINGLE_BYTES))
    decoded = "".join(map(decoder.feed, chunks)) + decoder.finish()
    assert decoded == codecs.decode(b"".join(map(bytes, chunks)), errors="replace")


def test_stream_decoder_emits_character_on_its_last_byte():
    decoder = StreamDecoder(build_token_table(SINGLE_BYTES))
    assert [decoder.feed([byte]) for byte in "é🙂a".encode()] == [
        "",
        "é",
        "",
        "",
        "",
        "🙂",
        "a",
    ]

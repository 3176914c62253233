"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

import unicodedata
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from adloom.llm import bpe, piece_encoder, reports
from adloom.llm.bpe_vocabulary import SPLIT_PATTERN, Vocabulary
from adloom.llm.corpus import resolve_tokenizer_path
from adloom.llm.perfect_hash import PerfectHash
from adloom.llm.piece_encoder import PieceEncoder
from adloom.llm.pre_tokens import pre_tokenize
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, read_documents


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_report_matches_tiktoken(spark, corpus_dir, library):
    def build_expected_row(doc_id, text):
        ids = library.encode_ordinary(text or "")
        hash_inputs = (" ".join(map(str, ids)), text or "")
        return (
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    expected = [build_expected_row(*row) for row in read_documents(corpus_dir)]
    assert_same_rows(reports.bpe_round_trip(spark, corpus_dir).collect(), expected)


def test_unicode_and_long_words_match_tiktoken_and_round_trip(
    spark, vocabulary, library
):
    assigned_chars = [
        c
        for c in map(chr, range(0x20000))
        if unicodedata.category(c) not in ("Cn", "Cs")
    ]
    texts = [
        "".join(f"a{c}'s {c}1  {c}\n" for c in assigned_chars[n::50]) for n in range(50)
    ]
    texts += ["a" * 50_000, " " * 5_000 + "x", "ab" * 999 + "0" * 999]
    result_df = bpe.decode(
        bpe.encode(documents(spark, enumerate(texts)), vocabulary), vocabulary
    )
    for doc_id, ids, decoded in result_df.collect():
        assert ids == library.encode_ordinary(texts[doc_id])
        assert decoded == texts[doc_id].encode()


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(kind):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    ranks = {bytes([byte]): byte for byte in range(256)}
    reference = tiktoken.Encoding(
        "own", pat_str=kind, mergeable_ranks=ranks, special_tokens={}
    )
    (actual,) = pre_tokenize(pa.array([all_chars]), kind)
    assert not set(actual) ^ set(reference.decode(reference.encode_ordinary(all_chars)))


def test_encoding_matches_for_letters_unknown_to_tiktoken(spark, vocabulary, library):
    text = "".join(
        f"a{c}'s {c}1 é{c}{c}.\n" for c in "\u088f\U00011de0\U000323b0\U0010ffff"
    )
    (row,) = bpe.encode_and_decode(documents(spark, [(1, text)]), vocabulary).collect()
    assert row.ids == library.encode_ordinary(text) and row.decoded == text.encode()


@settings(deadline=None, derandomize=True, max_examples=500)
@given(word=st.text("aeinrsté中", min_size=1, max_size=30))
def test_merges_match_tiktoken(vocabulary, library, word):
    (ids,) = vocabulary.encode_pieces([word.encode()])
    assert np.frombuffer(ids, "<i4").tolist() == library.encode_ordinary(word)


def test_full_cache_retains_earliest_pieces_and_preserves_ids(vocabulary, library):
    cache_misses = []
    encoder = PieceEncoder(
        lambda uncached: cache_misses.extend(uncached)
        or vocabulary.encode_pieces(uncached),
        2_000,
    )
    for batch_index in range(20):
        pieces = [" common", *(f" {batch_index * 7919 + n}" for n in range(5))]
        ids, _ = encoder(pa.array(pieces, pa.binary()), np.array([0, len(pieces)]))
        assert ids.tolist() == library.encode_ordinary("".join(pieces))
    assert cache_misses.count(b" common") == 1


@pytest.mark.parametrize("max_bytes", [0, 500, 1 << 20])
def test_hash_collisions_and_oversized_pieces_do_not_change_ids(
    vocabulary, library, monkeypatch, max_bytes
):
    def hash_by_length(pieces):
        return np.array([len(piece) for piece in pieces.to_pylist()], np.uint64)

    monkeypatch.setattr(piece_encoder, "hash_each", hash_by_length)
    encoder = PieceEncoder(vocabulary.encode_pieces, max_bytes)
    for pieces in ([" cat", " dog"], [], [" dog", " " + "z" * 900, " cow", " cat"]) * 2:
        ids, _ = encoder(pa.array(pieces, pa.binary()), np.array([0, len(pieces)]))
        assert ids.tolist() == library.encode_ordinary("".join(pieces))


def test_nulls_decode_to_empty_bytes(spark, vocabulary):
    ids_df = make_df(
        spark, "doc_id long, ids array<long>", [(None, None), (1, [64, None, 127])]
    )
    decoded_df = bpe.decode(ids_df, vocabulary).drop("ids")
    assert_same_rows(decoded_df.collect(), [(None, b""), (1, b"a\xc3")])


@pytest.mark.parametrize("size", [0, 1, 2, 50_000])
def test_perfect_hash_is_minimal(size):
    keys = np.random.default_rng(size).integers(1 << 63, size=size).astype(np.uint64)
    assert sorted(PerfectHash(keys)(keys)) == list(range(size))

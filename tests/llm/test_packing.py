"""Test token pieces against the tokenizers library and packing against a naive best fit."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adloom.llm import reports
from adloom.llm.best_fit import plan_slots
from adloom.llm.corpus import resolve_tokenizer_path
from adloom.llm.packing import pack_pieces, assemble_sequences
from adloom.llm.token_pieces import tokenize_into_pieces
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, edge_case_rows, read_documents


def tokenize_into_chunks(
    rows, tokenizer_name="word_bpe_49k.json", eos_id=1, chunk_size=4096
):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for chunk_index, start in enumerate(range(0, len(ids), chunk_size)):
            chunk = np.array(ids[start : start + chunk_size], "<u4")
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def reference_best_fit(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return sorted(bin_loads)


def contiguous_sequence_lengths(placements):
    """Return sorted sequence lengths from (sequence, offset, length) tuples, asserting contiguity."""
    pieces_by_sequence = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        pieces_by_sequence[sequence_id].append((offset, length))
    sequence_lengths = []
    for pieces in pieces_by_sequence.values():
        *starts, total_length = accumulate((length for _, length in pieces), initial=0)
        assert starts == [offset for offset, _ in pieces]
        sequence_lengths.append(total_length)
    return sorted(sequence_lengths)


def test_report_matches_reference_tokenizer_and_best_fit(spark, corpus_dir):
    actual = reports.packed_pieces(spark, corpus_dir).collect()
    expected = [
        (*fields, crc32(ids))
        for *fields, ids in tokenize_into_chunks(read_documents(corpus_dir))
    ]
    assert_same_rows([row[:5] for row in actual], expected)
    sequence_lengths = contiguous_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in actual
    )
    assert sequence_lengths == reference_best_fit([row.length for row in actual], 4096)


@settings(deadline=None, derandomize=True, max_examples=300)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 40)))
def test_histogram_plan_matches_reference_best_fit(histogram):
    plan = plan_slots(histogram, 30)
    placements = [
        (
            s.first_sequence + n // s.per_sequence,
            s.first_offset + n % s.per_sequence * s[0],
            s[0],
        )
        for s in plan
        for n in range(s.last_rank - s.first_rank + 1)
    ]
    assert contiguous_sequence_lengths(placements) == reference_best_fit(
        Counter(histogram).elements(), 30
    )


def test_sequences_contain_each_piece_at_its_offset(spark):
    tokenizer_name = "byte_bpe_50k.json"
    rows = edge_case_rows()
    packed_df = pack_pieces(
        tokenize_into_pieces(
            documents(spark, rows), resolve_tokenizer_path(tokenizer_name), 50256, 500
        ),
        500,
    )
    pieces = packed_df.collect()
    assert_same_rows(
        [row[:5] for row in pieces],
        tokenize_into_chunks(rows, tokenizer_name, 50256, 500),
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert sum(map(len, sequences.values())) == sum(len(row.ids) for row in pieces)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in pieces
    )


def test_packing_preserves_extra_columns(spark):
    df = documents(spark, [(1, "a")] * 3).drop("length")
    df = df.selectExpr("*", "2 AS length", "9 AS offset")
    packed_df = pack_pieces(df, 5)
    assert packed_df.columns == [*df.columns[:-1], "sequence_id", "offset"]
    placements = packed_df.select("rank", "sequence_id", "offset").collect()
    assert_same_rows(placements, [("x", 0, 0), ("x", 0, 2), ("x", 1, 0)])


@pytest.mark.parametrize("length", [None, 0, 6])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 5"):
        pack_pieces(make_df(spark, "length long", [(length,)]), 5)

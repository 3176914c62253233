"""Byte-level BPE encoding and decoding of a corpus, without a shuffle.

Each worker encodes a distinct pre-token once and uses Arrow to assemble the token ids per batch.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from adloom.llm.batches import (
    Batches,
    as_bytes,
    from_bytes,
    split_batches,
    sizes_to_offsets,
)
from adloom.llm.bpe_vocabulary import Vocabulary
from adloom.llm.corpus import cache_per_worker, texts
from adloom.llm.piece_encoder import PieceEncoder
from adloom.llm.pre_tokens import pre_tokenize

_ENCODED = "doc_id long, ids array<int>"
_DECODED = f"{_ENCODED}, decoded binary"


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row and return its `doc_id` and token `ids`, without special tokens.

    Null or empty text produces an empty `ids` array.
    """
    return texts(docs_df).mapInArrow(
        _make_batch_encoder(docs_df.sparkSession, vocabulary), _ENCODED
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row and return its `doc_id`, `ids` and `decoded` bytes.

    The output is binary because a partial token sequence may end mid-character. Null arrays are
    treated as empty and null ids are skipped. An out-of-range id raises an error.
    """
    ids_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", "cast(ids AS array<int>) AS ids"
    )
    return ids_df.mapInArrow(partial(_decode, vocabulary), _DECODED)


def encode_and_decode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply `encode` and then `decode` in a single pass through the Python worker."""
    encode_batches = _make_batch_encoder(docs_df.sparkSession, vocabulary)
    return texts(docs_df).mapInArrow(
        lambda batches: _decode(vocabulary, encode_batches(batches)), _DECODED
    )


def _make_batch_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[Batches], Batches]:
    get_encoder = cache_per_worker(
        spark, lambda: PieceEncoder(vocabulary.encode_pieces)
    )
    return lambda batches: _encode(vocabulary.split_pattern, get_encoder(), batches)


def _encode(split_pattern: str, encoder: PieceEncoder, batches: Batches) -> Batches:
    for batch in split_batches(batches):
        pieces_by_doc = pre_tokenize(batch["text"], split_pattern)
        pieces = pa.array(list(chain.from_iterable(pieces_by_doc)), pa.large_binary())
        ids, offsets = encoder(
            pieces, sizes_to_offsets([len(doc_pieces) for doc_pieces in pieces_by_doc])
        )
        ids_by_doc = pa.ListArray.from_arrays(offsets, ids)
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids_by_doc})


def _decode(vocabulary: Vocabulary, batches: Batches) -> Batches:
    for batch in batches:
        data, token_offsets = as_bytes(vocabulary.tokens.take(batch["ids"].flatten()))
        n_ids = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
        decoded = from_bytes(data, token_offsets[sizes_to_offsets(n_ids)])
        yield batch.append_column("decoded", decoded.cast(pa.binary()))

"""Tokenize documents with a `tokenizers` file and split them to fit a maximum sequence length."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer

from adloom.llm.batches import (
    Batches,
    from_bytes,
    expand_group_indices,
    split_batches,
    split_words,
    sizes_to_offsets,
)
from adloom.llm.corpus import cache_per_worker, texts
from adloom.llm.piece_encoder import PieceEncoder

EncodeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_WORDS_PER_CALL = 32


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_tokens: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each row, append `end_id`, and split the result into pieces of up to `max_tokens`.

    Returns one row per piece with `doc_id`, a zero-based `piece` index, `start` (token offset in
    the document), `length`, and `ids` as little-endian 32-bit integers. Null or empty text yields
    a single piece containing only `end_id`. Duplicate rows yield duplicate pieces.

    Set `by_word` if the tokenizer drops whitespace and no token can span it. Each worker then
    tokenizes each distinct word only once, which is several times faster.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    make_encoder = partial(
        _make_word_encoder if by_word else _make_text_encoder, definition
    )
    encoder = cache_per_worker(docs.sparkSession, make_encoder)
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return texts(docs).mapInArrow(
        partial(_encode_and_split, encoder, end_id, max_tokens), schema
    )


def _encode_and_split(
    encoder: Callable[[], EncodeFn], end_id: int, size: int, batches: Batches
) -> Batches:
    encode = encoder()
    for batch in split_batches(batches, max_bytes=4 << 20):
        ids, text_starts = encode(batch["text"])
        n_tokens = np.diff(text_starts) + 1
        doc_idx, piece_idx = expand_group_indices(-(-n_tokens // size))
        lengths = np.minimum(n_tokens[doc_idx] - piece_idx * size, size)
        terminated_ids = np.insert(ids, text_starts[1:], end_id)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * size,
                "length": lengths,
                "ids": from_bytes(terminated_ids, 4 * sizes_to_offsets(lengths)).cast(
                    pa.binary()
                ),
            }
        )


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    """Return token IDs. A single-item batch skips offset tracking and stays on the task's core."""
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _make_text_encoder(definition: str) -> EncodeFn:
    tokenizer = _load_tokenizer(definition)

    def encode(text_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [_ids(tokenizer, text) for text in text_array.to_pylist()]
        return np.fromiter(chain.from_iterable(id_lists), "<i4"), sizes_to_offsets(
            list(map(len, id_lists))
        )

    return encode


def _make_word_encoder(definition: str) -> EncodeFn:
    """Build an encoder that tokenizes many words per call, using a space token as the delimiter."""
    tokenizer = _load_tokenizer(definition)
    tokenizer.add_tokens([AddedToken(" ", normalized=False)])
    space_id = tokenizer.token_to_id(" ")

    def encode_words(words: list[bytes]) -> np.ndarray:
        chunks = (b"".join(batch).decode() for batch in batched(words, _WORDS_PER_CALL))
        ids = np.fromiter(
            chain.from_iterable(_ids(tokenizer, text) for text in chunks), "<i4"
        )
        n_tokens = np.diff(np.flatnonzero(ids == space_id), prepend=-1) - 1
        return from_bytes(
            ids[ids != space_id], 4 * sizes_to_offsets(n_tokens)
        ).to_numpy(zero_copy_only=False)

    encoder = PieceEncoder(encode_words)
    return lambda text_array: encoder(*split_words(text_array))

"""Score toxicity using character n-grams scaled by naive Bayes ratios (Wang and Manning, 2012).

Each feature indicates the presence of an n-gram, scaled by its log-count ratio between toxic and
clean texts. A logistic regression is trained on these features. Both the counting and the
regression run on Spark, over all labelled rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adloom.functions.sql import double_literal, aliased_columns
from adloom.llm.batches import Batches, split_batches, sizes_to_offsets
from adloom.llm.corpus import checkpoint_to_scratch, texts

_SHORTEST, _LONGEST = 3, 5
_HASH_BITS = 22
_N_HASHES = 1 << _HASH_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BATCH_BYTES = 256 << 10
# Broadcast up to this many labels (about 100 MB) to avoid shuffling the texts.
_MAX_BROADCAST_LABELS = 2_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model: log-odds are `bias` plus the `weights` of the hashed `ngrams` in a text."""

    ngrams: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_features: int = 1 << 14,
    min_evidence: float = 15.0,
    regularization: float = 1e-4,
    max_iterations: int = 30,
) -> ToxicityModel:
    """Train a model on the documents whose `toxic` value in `labels` is 0 or 1.

    Other labels and null IDs are ignored, and an ID with conflicting labels is treated as toxic.
    All n-grams of 3 to 5 characters are counted. Feature selection keeps the top `max_features` by
    G-test statistic, among those scoring at least `min_evidence`. If none qualify (e.g. with a
    single class or empty input), the model always predicts the smoothed fraction of toxic examples.
    """
    typed_labels = labels.selectExpr("bigint(doc_id) AS doc_id", "int(toxic) AS toxic")
    doc_labels = (
        typed_labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(*aliased_columns(label="max(toxic)"))
    )
    doc_labels = checkpoint_to_scratch(doc_labels, "labels")
    if doc_labels.count() <= _MAX_BROADCAST_LABELS:
        doc_labels = F.broadcast(doc_labels)
    examples = checkpoint_to_scratch(
        texts(docs).join(doc_labels, "doc_id").drop("doc_id"), "examples"
    )
    n_clean, n_toxic = examples.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)"
    ).first()
    ngrams, ratios = _log_count_ratios(
        examples, n_clean, n_toxic, max_features, min_evidence
    )
    if not len(ngrams):
        return ToxicityModel(ngrams, ratios, math.log((n_toxic + 1) / (n_clean + 1)))

    schema = StructType().add("label", "integer").add("features", VectorUDT())
    vectors = examples.mapInArrow(partial(_vectorize, ngrams, ratios), schema)
    # Standardization would undo the ratio scaling, which reduces the penalty on informative features.
    lr_model = LogisticRegression(
        regParam=regularization, maxIter=max_iterations, standardization=False
    ).fit(checkpoint_to_scratch(vectors, "vectors"))
    return ToxicityModel(
        ngrams, ratios * lr_model.coefficients.toArray(), lr_model.intercept
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and `score`, the probability that the text is toxic, for each input row.

    The score depends only on the text. Null or empty text is scored from the model's bias alone.
    """
    scored = texts(docs).mapInArrow(
        partial(_score_batches, model), "doc_id long, log_odds double"
    )
    return scored.selectExpr("doc_id", "1 / (1 + exp(-log_odds)) AS score")


def _log_count_ratios(
    examples: DataFrame,
    n_clean: int,
    n_toxic: int,
    max_features: int,
    min_evidence: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected n-grams and their smoothed toxic-to-clean log-count ratios."""
    partial_counts = examples.mapInArrow(
        _count_ngrams_by_class, "ngram long, clean long, toxic long"
    )
    counts = partial_counts.groupBy("ngram").agg(
        *aliased_columns(clean="sum(clean)", toxic="sum(toxic)")
    )
    ratio = f"ln((toxic + 1) / {n_toxic + 2}) - ln((clean + 1) / {n_clean + 2})"
    loglik_present = _log_likelihood("clean", "toxic")
    loglik_absent = _log_likelihood(f"({n_clean} - clean)", f"({n_toxic} - toxic)")
    g_statistic = f"2 * ({loglik_present} + {loglik_absent} - {_log_likelihood(n_clean, n_toxic)})"
    scored = counts.select("ngram", *aliased_columns(ratio=ratio, evidence=g_statistic))
    significant = scored.where(f"evidence >= {double_literal(min_evidence)}")
    selected = significant.orderBy(F.desc("evidence"), "ngram").take(max_features)
    return np.array([row.ngram for row in selected], np.int64), np.array(
        [row.ratio for row in selected]
    )


def _log_likelihood(a: object, b: object) -> str:
    """Build SQL for the log-likelihood of class counts `a` and `b` at their observed proportions."""
    terms = [
        f"{n} * ln(greatest({n}, 1) / greatest(bigint({a}) + {b}, 1))" for n in (a, b)
    ]
    return f"({' + '.join(terms)})"


def _hash_ngrams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield document indices and hashes per n-gram length, over lowercased, space-padded text."""
    padded = [f" {text} " for text in pc.utf8_lower(column).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    code_points = np.maximum(code_points, ord(" "))
    doc_idx = np.repeat(np.arange(len(padded), dtype=np.int32), list(map(len, padded)))
    hashes = code_points * _HASH_MULTIPLIER
    for length in range(2, _LONGEST + 1):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[length - 1 :]
        ) * _HASH_MULTIPLIER
        if length >= _SHORTEST:
            is_same_doc = doc_idx[: len(hashes)] == doc_idx[length - 1 :]
            yield doc_idx[: len(hashes)][is_same_doc], hashes[
                is_same_doc
            ] >> 32 - _HASH_BITS


def _deduplicate_pairs(
    pairs: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (document index, feature) pairs in sorted order."""
    packed = np.concatenate(
        [
            doc_idx.astype(np.int64) << _HASH_BITS | features
            for doc_idx, features in pairs
        ]
    )
    packed.sort()
    packed = packed[np.diff(packed, prepend=-1) != 0]
    return packed >> _HASH_BITS, packed & _N_HASHES - 1


def _extract_features(ngrams: np.ndarray, batches: Batches) -> Iterator[tuple]:
    """Yield each batch with its distinct (document index, index into `ngrams`) pairs."""
    hash_to_index = np.zeros(_N_HASHES, np.int32)
    is_selected = np.zeros(_N_HASHES, bool)
    hash_to_index[ngrams], is_selected[ngrams] = np.arange(len(ngrams)), True
    for batch in split_batches(batches, _BATCH_BYTES):
        pairs = []
        for doc_idx, hashes in _hash_ngrams(batch["text"]):
            matches = np.flatnonzero(is_selected.take(hashes))
            pairs.append((doc_idx[matches], hash_to_index[hashes[matches]]))
        yield batch, *_deduplicate_pairs(pairs)


def _count_ngrams_by_class(batches: Batches) -> Batches:
    """Compute each n-gram's document frequency in a partition's clean and toxic texts."""
    counts = np.zeros(2 * _N_HASHES, np.int64)
    for batch in split_batches(batches, _BATCH_BYTES):
        doc_idx, hashes = _deduplicate_pairs(list(_hash_ngrams(batch["text"])))
        np.add.at(counts, 2 * hashes + batch["label"].to_numpy()[doc_idx], 1)
    clean, toxic = counts[0::2], counts[1::2]
    seen = np.flatnonzero(clean | toxic)
    yield pa.record_batch({"ngram": seen, "clean": clean[seen], "toxic": toxic[seen]})


def _vectorize(ngrams: np.ndarray, ratios: np.ndarray, batches: Batches) -> Batches:
    for batch, doc_idx, feature_idx in _extract_features(ngrams, batches):
        offsets = sizes_to_offsets(np.bincount(doc_idx, minlength=batch.num_rows))
        sparse_fields = {
            "type": np.zeros(batch.num_rows, np.int8),
            "size": np.full(batch.num_rows, len(ngrams), np.int32),
            "indices": pa.ListArray.from_arrays(offsets, feature_idx.astype(np.int32)),
            "values": pa.ListArray.from_arrays(offsets, ratios[feature_idx]),
        }
        vectors = pa.record_batch(sparse_fields).to_struct_array()
        yield pa.record_batch({"label": batch["label"], "features": vectors})


def _score_batches(model: ToxicityModel, batches: Batches) -> Batches:
    for batch, doc_idx, feature_idx in _extract_features(model.ngrams, batches):
        log_odds = model.bias + np.bincount(
            doc_idx, model.weights[feature_idx], batch.num_rows
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "log_odds": log_odds})

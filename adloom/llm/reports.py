"""Reports that run each operator on the full `documents` table of a data directory.

Reports contain digests instead of texts and token lists, so results are cheap to store and compare.
Call the operators directly to get the texts, spans and token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adloom.functions.sql import comma_separated, aliased_columns, quoted
from adloom.llm import bpe
from adloom.llm.bpe_vocabulary import Vocabulary
from adloom.llm.corpus import read_documents, resolve_tokenizer_path
from adloom.llm.exact_dedup import find_exact_duplicates
from adloom.llm.licenses import scan_licenses
from adloom.llm.min_max_hash import SimilarityConfig
from adloom.llm.near_dedup import find_near_duplicates
from adloom.llm.packing import pack_pieces
from adloom.llm.quality import build_quality_report
from adloom.llm.secret_scan import GENERIC_RULES, scan_secrets
from adloom.llm.substring_dedup import remove_repeated_passages
from adloom.llm.suffix_dedup import remove_repeated_bytes
from adloom.llm.token_pieces import tokenize_into_pieces
from adloom.llm.toxicity import score_toxicity, train_toxicity

SEQUENCE_TOKENS = 4096

_END_OF_DOCUMENT = 1
_IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 5 = 0, true)"


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `find_near_duplicates` with 4-word shingles and an 80% Jaccard threshold."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `find_exact_duplicates` to map each document to the retained copy of its text."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's top `license`, its `containment`, and comma-separated `licenses`."""
    return scan_licenses(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "license",
        "get(matches, 0).containment AS containment",
        "concat_ws(',', matches.license) AS licenses",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main counts, `kept` flag and comma-separated `failed_rules`.

    `base_failed` flags documents with under 50 words or over half their words in repeated trigrams.
    """
    base_failed = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
    return build_quality_report(read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *aliased_columns(
            base_failed=base_failed,
            kept="kept",
            failed_rules="concat_ws(',', failed_rules)",
        ),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as comma-separated `spans` in kind:start:end format.

    Matches of the generic rules are also counted by kind, and their list is hashed as `base_sha256`.
    """
    kinds = [rule.kind for rule in GENERIC_RULES]
    counts = {
        f"n_{k}": f"bigint(size(filter(spans, s -> s.kind = {quoted(k)})))"
        for k in kinds
    }
    generic_spans = (
        f"filter(spans, s -> s.kind IN ({comma_separated(map(quoted, kinds))}))"
    )
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *aliased_columns(
            **counts,
            base_sha256=f"sha2({_format_spans(generic_spans)}, 256)",
            spans=_format_spans("spans"),
        ),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's `n_tokens` and digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.load(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return bpe.encode_and_decode(
        read_documents(spark, data_dir), vocabulary
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize with the word-level vocabulary into pieces of at most `SEQUENCE_TOKENS` tokens."""
    path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return tokenize_into_pieces(
        docs, path, _END_OF_DOCUMENT, SEQUENCE_TOKENS, by_word=True
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the sequence and offset of each training piece, with `ids_crc32` instead of its ids."""
    pieces = training_pieces(read_documents(spark, data_dir), tokenizer_dir)
    return pack_pieces(
        pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"), SEQUENCE_TOKENS
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report word counts and an output digest for `remove_repeated_passages` (35-word windows)."""
    deduplicated = remove_repeated_passages(
        read_documents(spark, data_dir), window_words=35
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and an output digest for `remove_repeated_bytes` (200-byte minimum)."""
    return remove_repeated_bytes(read_documents(spark, data_dir), min_bytes=200).select(
        *("doc_id", "n_bytes", "n_removed"),
        *aliased_columns(n_spans="bigint(size(spans))", kept_sha256="sha2(kept, 256)"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the `labels` table and report each document's `score` and `predicted` (score >= 0.5).

    Null ids and a 20% split chosen by id checksum are `held_out`: their labels are not used.
    """
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train_toxicity(docs.where(f"NOT {_IS_HELD_OUT}"), labels)
    return score_toxicity(docs, model).selectExpr(
        "doc_id",
        f"{_IS_HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def _format_spans(spans: str) -> str:
    return f"concat_ws(',', transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)))"

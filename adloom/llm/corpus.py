"""Helpers for reading document tables, deriving document keys and joining results back to rows."""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from adloom.functions.sql import aliased_columns
from adloom.session import materialize, settings, repartition_for_parallelism

Kept = TypeVar("Kept")

TEXT = "coalesce(string(text), '')"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# IDs may be null or duplicated, so the join key combines the ID with a hash of the ID and text.
DOC_KEY = ["key_id", "key_hash"]
DOC_KEY_SCHEMA = "key_id long, key_hash long"
DOC_KEY_EXPRS = (
    "coalesce(bigint(doc_id), 0) AS key_id",
    f"xxhash64(bigint(doc_id), {TEXT}) AS key_hash",
)
_ID_AND_TEXT = ("bigint(doc_id) AS doc_id", f"{TEXT} AS text")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`, repartitioned to use all cores."""
    return repartition_for_parallelism(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.selectExpr(*_ID_AND_TEXT)


def keyed(docs: DataFrame) -> DataFrame:
    """Select the `DOC_KEY` columns, followed by the columns that `texts` returns."""
    return docs.selectExpr(*DOC_KEY_EXPRS, *_ID_AND_TEXT)


def wrap_rows_with_key(docs: DataFrame) -> DataFrame:
    """Select `DOC_KEY` and nest all input columns in a `row` struct to avoid name collisions."""
    return docs.selectExpr(*DOC_KEY_EXPRS, "struct(*) AS row")


def get_distinct_texts(docs: DataFrame) -> DataFrame:
    """Return one `text` per `DOC_KEY`. Duplicates are combined map-side, before the shuffle."""
    return keyed(docs).groupBy(*DOC_KEY).agg(*aliased_columns(text="any_value(text)"))


def select_one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of `docs` per key in `keys`: the one whose non-text JSON sorts first."""
    tiebreaker_expr = "to_json(struct(* EXCEPT (text))) AS others"
    keyed_rows = docs.selectExpr(*DOC_KEY_EXPRS, "struct(*) AS row", tiebreaker_expr)
    deduplicated = keyed_rows.groupBy(*DOC_KEY).agg(
        *aliased_columns(row="min_by(row, others)")
    )
    return deduplicated.join(keys, DOC_KEY, "left_semi").select("row.*")


def checkpoint_to_scratch(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` to shared scratch storage and clean up its shuffle files."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with settings(df.sparkSession, cleanup_conf):
        return materialize(df, label)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Kept]
) -> Callable[[], Kept]:
    """Return a getter that calls `factory` once per Python worker, e.g. to share a warm cache.

    The result is stored in a broadcast list, since a worker reuses its copy of a broadcast value
    across tasks.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Kept:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create

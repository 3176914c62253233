"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.building import make_df, read_rows

Rows = list[tuple[int | None, str | None]]

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row key_id key_hash kept words lines counts spans start end length rank share bucket digest
    content node leader others clean gaps wide ids score label matches held shard kind
""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER_CASE)


def random_prose(seed: object, n_words: int) -> str:
    """Generate random text with enough stop words to resemble natural language."""
    rng = Random(str(seed))
    return " ".join(
        (
            rng.choice(["the", "of", "und"])
            if n % 4 == 3
            else "".join(rng.choices("abcdeéfgh", k=6))
        )
        for n in range(n_words)
    )


def apply_random_edits(text: str, seed: object, n_edits: int) -> str:
    rng, words = Random(str(seed)), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def edge_case_rows() -> Rows:
    """Return rows with nulls, blanks, rare characters, very long text, and duplicate ids and rows."""
    duplicate_text = random_prose("twice", 80)
    shared_text = random_prose("shared", 70)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (None, None),
        (None, random_prose("no id", 60)),
        (0, random_prose("no id", 60)),
        (None, random_prose("no id either", 60)),
        (4, duplicate_text),
        (4, duplicate_text),
        (4, random_prose("same id", 90)),
        (5, duplicate_text.upper()),
        (-6, "one"),
        (7, "﻿Été İß x y \x00 \x1c 😀😀 é 中文 <|endoftext|> I'll  it's\r\n\n"),
        (8, f"{random_prose('long', 60_000)}\n{shared_text}"),
        (2**63 - 1, f"  {shared_text}\n"),
        (9, "la " * 3_000),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to expose name collisions."""
    df = make_df(spark, "doc_id long, text string", rows).repartition(3)
    return df.selectExpr(
        "*",
        *[f"'x' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES],
        "map(1, 2) AS `a.b`",
    )


def read_documents(data_dir: str) -> Rows:
    return [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]


def write_corpus(data_dir: Path, rows: Rows, labels: Iterable[tuple] = ()) -> str:
    """Write the `documents` and `labels` tables as Parquet and return the directory path."""
    schema = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
    }
    records = [
        dict(doc_id=i, text=text, n_chars=len(text) if text else None)
        for i, text in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(schema)), data_dir / "documents.parquet"
    )
    label_records = [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in labels]
    label_schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    pq.write_table(
        pa.Table.from_pylist(label_records, label_schema), data_dir / "labels.parquet"
    )
    return str(data_dir)

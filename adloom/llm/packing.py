"""Best-fit bin packing of token pieces into training sequences, planned from a length histogram.

The planner only needs the histogram, which has at most one row per possible length. Each piece is
then assigned to a planned slot by its rank among pieces of the same length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from adloom.functions.sql import aliased_columns
from adloom.llm.best_fit import SlotRange, plan_slots
from adloom.llm.corpus import checkpoint_to_scratch
from adloom.operators.rows import with_columns
from adloom.session import create_literal_df, get_shuffle_partitions

# A plan has a few rows per distinct length. Broadcast plans of up to this many rows (6 MB).
_MAX_BROADCAST_SLOTS = 100_000


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack rows with a `length` of 1 to `capacity` into sequences of at most `capacity` tokens.

    Returns every row, including duplicates, with `sequence_id` and `offset` added or replaced.
    Pieces are contiguous from offset 0 within a sequence. Rows of the same length are assigned to
    slots by content hash, so the result is deterministic across clusters.
    """
    rows = pieces.drop("sequence_id", "offset").selectExpr("struct(*) AS row")
    rows = with_columns(
        rows, length="nvl(bigint(row.length), 0)", draw="xxhash64(string(row))"
    )
    rows = checkpoint_to_scratch(rows, "pieces")
    plan = plan_slots(dict(rows.groupBy("length").count().collect()), capacity)
    schema = StructType([StructField(name, LongType()) for name in SlotRange._fields])
    slots = create_literal_df(pieces.sparkSession, map(SlotRange._asdict, plan), schema)
    if len(plan) <= _MAX_BROADCAST_SLOTS:
        slots = F.broadcast(slots)
    assigned_rows = (
        _with_rank_by_length(rows)
        .join(slots, "length")
        .where("rank BETWEEN first_rank AND last_rank")
    )
    return assigned_rows.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the packed output of `tokenize_into_pieces` into training sequences.

    Returns one row per `sequence_id`: its `length`, its `ids` as little-endian 32-bit integers, and
    the `doc_ids` and `offsets` of its pieces, from which attention masks can be derived.
    """
    sorted_parts = "sort_array(collect_list(struct(offset, doc_id, ids)))"
    grouped = packed.groupBy("sequence_id").agg(
        *aliased_columns(length="sum(length)", parts=sorted_parts)
    )
    return grouped.selectExpr(
        "sequence_id",
        "length",
        "aggregate(parts.ids, X'', (head, tail) -> concat(head, tail)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _with_rank_by_length(rows: DataFrame) -> DataFrame:
    """Add a zero-based `rank` within each length, ordered by the hash column `draw`.

    To avoid sending all pieces of one length to a single task, the hash range is split into one
    shard per shuffle partition. The rank is the rank within the shard plus the row count of all
    preceding shards.
    """
    n_shards = get_shuffle_partitions(rows.sparkSession)
    rows = with_columns(
        rows, share=f"shiftright(shiftright(draw, 32) * {n_shards}, 32)"
    )
    shard_sizes = rows.groupBy("length", "share").count()
    shard_offset = "sum(count) OVER (PARTITION BY length ORDER BY share) - count"
    joined = rows.join(
        with_columns(shard_sizes, before=shard_offset), ["length", "share"]
    )
    rank_in_shard = "row_number() OVER (PARTITION BY length, share ORDER BY draw)"
    return with_columns(joined, rank=f"before + {rank_in_shard} - 1")

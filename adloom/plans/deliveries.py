"""Load jobs with an audit log for each delivery: a folder of Avro files or a batch from a topic."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from adloom.functions.sql import aliased_columns, quoted
from adloom.functions.time import date_literal
from adloom.operators.rows import union_by_name, with_columns
from adloom.plans.ingest import stage_feed
from adloom.sources.files import open_bid_files
from adloom.storage.progress import list_unread_files
from adloom.storage.warehouse import Transaction, Warehouse
from adloom.tables import BIDS, DATE, LONG, STRING, STRING_ARRAY, Feed, Table
from adloom.validation.bids import STANDARD_RULES, check_bids_by_file
from adloom.validation.rules import Rules

_OUTCOME_COUNTS = {
    "n_staged": "count_if(outcome = 'staged')",
    "n_quarantined": "count_if(outcome = 'quarantined')",
}
_RULE_LIST_COLUMNS = ("failed_rules", "raised_rules")
BID_FILE_LOG = Table(
    "bid_file_log",
    {"file_id": LONG, "path": STRING, "file_status": STRING}
    | dict.fromkeys(_RULE_LIST_COLUMNS, STRING_ARRAY)
    | dict.fromkeys(_OUTCOME_COUNTS, LONG),
)


def load_bid_files(
    warehouse: Warehouse, input_dir: str, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Incrementally stage new Avro files under `input_dir`, accepting or rejecting each as a whole.

    A file is 'damaged' if it is corrupt, 'refused' if any of the `rules` fails or raises on any of
    its records, and 'loaded' otherwise. A bad file doesn't block the others, and anything that
    isn't staged is quarantined with its rejection reasons.

    Returns the full file log: each file's `file_status`, `failed_rules` and `raised_rules` and, for
    loaded files, the number of records staged or quarantined for not fitting the table schema.
    """
    paths, checkpoint = list_unread_files(warehouse, input_dir, "bid-files")
    files, messages = open_bid_files(warehouse.spark, paths)

    def write_file_log(transaction: Transaction, validated: DataFrame) -> None:
        new_files = files.join(warehouse.read(BID_FILE_LOG), "file_id", "left_anti")
        aggregations = aliased_columns(
            path="max(path)",
            file_status="""CASE WHEN bool_or(is_damaged) THEN 'damaged'
                WHEN bool_or(outcome = 'refused') THEN 'refused' ELSE 'loaded' END""",
            **{name: f"coalesce(max({name}), array())" for name in _RULE_LIST_COLUMNS},
            **_OUTCOME_COUNTS,
        )
        by_file = union_by_name(
            [new_files, with_columns(validated, file_id="topic_partition")]
        ).groupBy("file_id")
        transaction.append(BID_FILE_LOG, by_file.agg(*aggregations))
        checkpoint.save(transaction)

    if paths:
        stage_feed(
            warehouse,
            BIDS,
            messages,
            partial(check_bids_by_file, rules=rules),
            then=write_file_log,
        )
    return warehouse.read(BID_FILE_LOG)


def get_delivery_log_table(feed: Feed) -> Table:
    """Return the audit table of message counts per `load_delivery` run and topic partition."""
    long_columns = (
        "topic_partition",
        "n_delivered",
        "n_known",
        *_OUTCOME_COUNTS,
        "last_offset",
    )
    run_schema = {"run_date": DATE, "run_kind": STRING}
    return Table(
        f"{feed.name}_deliveries", run_schema | dict.fromkeys(long_columns, LONG)
    )


def load_delivery(
    warehouse: Warehouse, feed: Feed, messages: DataFrame, run_date: date, run_kind: str
) -> None:
    """Stage the topic `messages` that no earlier run ingested, and log the counts by outcome.

    A delivery may resume from the saved offsets, or be an export that overlaps loaded data and
    backfills its gaps. Messages are deduplicated against stored rows by id rather than by offset,
    and `last_offset` never decreases. Rerunning a completed `run_date` and `run_kind` is a no-op.
    """
    step_name = f"stage-{feed.name}-{run_kind}-{run_date}"
    if warehouse.parts.has_finished(step_name):
        return
    previous_receipts = warehouse.read(feed.receipts)

    def write_delivery_log(transaction: Transaction, validated: DataFrame) -> None:
        log_inputs = [
            messages.selectExpr(
                "topic_partition", "topic_offset", "true AS is_delivered"
            ),
            previous_receipts.selectExpr(
                "source_id AS topic_partition", "last_position AS topic_offset"
            ),
            validated.select("topic_partition", "outcome"),
        ]
        aggregations = aliased_columns(
            n_delivered="count(is_delivered)",
            n_known="count(is_delivered) - count(outcome)",
            n_staged=_OUTCOME_COUNTS["n_staged"],
            n_quarantined="count_if(outcome <> 'staged')",
            last_offset="max(topic_offset)",
        )
        entries = (
            union_by_name(log_inputs)
            .groupBy("topic_partition")
            .agg(*aggregations)
            .where("n_delivered > 0")
        )
        run_columns = {"run_date": date_literal(run_date), "run_kind": quoted(run_kind)}
        transaction.append(
            get_delivery_log_table(feed), with_columns(entries, **run_columns)
        )

    stage_feed(warehouse, feed, messages, then=write_delivery_log, step_name=step_name)

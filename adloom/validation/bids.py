"""Validation of decoded messages from the bid request feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adloom.functions.sql import any_of, matching_labels, aliased_columns
from adloom.operators.ordered import RunningTotal, position_slices, with_running_totals
from adloom.operators.rows import with_columns
from adloom.session import materialize
from adloom.tables import BIDS, MAX_TEXT_LENGTH
from adloom.validation.rules import Rules, is_integer, is_string, evaluate_rule

# Number of records that are loaded or rejected together.
BATCH_SIZE = 100

# Rules that every record in a batch must pass for the batch to be loaded.
STANDARD_RULES: Rules = {
    "user_id": is_integer,
    "auction_details": is_string,
    "ad_targeting_criteria": is_string,
}
RULE_SETS = {
    "standard": STANDARD_RULES,
    "priced": {**STANDARD_RULES, "bid_price": is_integer},
}

_IS_SKIPPED = "consumer_error IS NOT NULL"
_RECORD_ERROR_CONDITIONS = {
    **{f"null:{column}": f"{column} IS NULL" for column in BIDS.columns},
    "too_long:auction_details": f"length(auction_details) > {MAX_TEXT_LENGTH}",
    "too_long:ad_targeting_criteria": f"length(ad_targeting_criteria) > {MAX_TEXT_LENGTH}",
}
_STORAGE_ERROR_CONDITIONS = {
    reason: condition
    for reason, condition in _RECORD_ERROR_CONDITIONS.items()
    if reason == f"null:{BIDS.key}" or reason.startswith("too_long")
}


def check_bids_by_row(messages: DataFrame) -> DataFrame:
    """Validate each message independently. Also supports streaming DataFrames."""
    unbatched = with_columns(messages, batch_no="bigint(NULL)")
    return _with_validation_outcome(
        unbatched, _RECORD_ERROR_CONDITIONS, is_refused="false"
    )


def check_bids_in_batches(
    messages: DataFrame, rules: Rules = STANDARD_RULES, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Assign messages to batches, and reject a whole batch if any record fails a rule.

    Batches are formed per topic partition and day, in offset order. `batch_no` continues from the
    `last_batch_no` column, if present. A rejected record's reasons list each rule that its batch
    failed, as 'batch_rule:<name>', and each that raised, as 'rule_error:<name>'. A rule on a
    missing column rejects every batch.
    """
    partition_columns = ["topic_partition", "_day"]
    flagged, flags = _with_rule_flags(messages, rules)
    numbered = with_running_totals(
        with_columns(flagged, _day="date(received_at)"),
        partition_columns,
        "struct(topic_offset, message_id)",
        {"_number": RunningTotal("sum", f"if({_IS_SKIPPED}, 0, 1)")},
        position_slices("topic_offset"),
    )
    last_batch_no = (
        "coalesce(last_batch_no, 0)" if "last_batch_no" in messages.columns else "0"
    )
    batched = with_columns(
        numbered,
        batch_no=f"if({_IS_SKIPPED}, NULL, {last_batch_no} + (_number - 1) div {batch_size} + 1)",
        _alone=f"if({_IS_SKIPPED}, message_id, NULL)",
    )
    batch_window = "PARTITION BY topic_partition, _day, batch_no, _alone"
    batch_flags = {
        flag: f"bool_or({flag}) OVER ({batch_window})" for flag in flags.values()
    }
    validated = _with_validation_outcome(
        with_columns(batched, **batch_flags),
        flags | _STORAGE_ERROR_CONDITIONS,
        any_of(batch_flags),
    )
    return validated.drop("_day", "_number", "_alone", *batch_flags)


def check_bids_by_file(messages: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Like `check_bids_in_batches`, with each file (its `topic_partition`) as one batch.

    Also adds `failed_rules` and `raised_rules`: the sorted names of the rules that failed or
    raised in the message's file.
    """
    flagged, flags = _with_rule_flags(messages, rules)
    file_flags = {
        flag: f"bool_or({flag} AND NOT {_IS_SKIPPED})" for flag in flags.values()
    }
    files = flagged.groupBy("topic_partition").agg(
        *aliased_columns(batch_no="1L", **file_flags)
    )
    files = materialize(files, "files")
    validated = _with_validation_outcome(
        messages.join(files, "topic_partition"),
        flags | _STORAGE_ERROR_CONDITIONS,
        any_of(file_flags),
    )
    return with_columns(
        validated,
        failed_rules=matching_labels(
            {name: flags[f"batch_rule:{name}"] for name in sorted(rules)}
        ),
        raised_rules=matching_labels(
            {name: flags[f"rule_error:{name}"] for name in sorted(rules)}
        ),
    ).drop(*file_flags)


def _with_rule_flags(
    messages: DataFrame, rules: Rules
) -> tuple[DataFrame, dict[str, str]]:
    """Add failure and error flag columns for each rule, and also return their names by reason."""
    conditions = {}
    for name, rule in rules.items():
        outcome = evaluate_rule(messages, name, rule)
        conditions[f"batch_rule:{name}"] = outcome.eqNullSafe(False)
        conditions[f"rule_error:{name}"] = outcome.isNull()
    flags = {reason: f"_flag_{i}" for i, reason in enumerate(conditions)}
    return (
        messages.withColumns({flags[reason]: conditions[reason] for reason in flags}),
        flags,
    )


def _with_validation_outcome(
    messages: DataFrame, error_conditions: dict[str, str], is_refused: str
) -> DataFrame:
    reasons = f"if({_IS_SKIPPED}, array('consumer_error'), sort_array({matching_labels(error_conditions)}))"
    outcome = f"""CASE
        WHEN {_IS_SKIPPED} THEN 'skipped'
        WHEN {is_refused} THEN 'refused'
        WHEN {any_of(error_conditions.values())} THEN 'quarantined'
        ELSE 'staged'
    END"""
    return with_columns(messages, reasons=reasons, outcome=outcome)

"""Checks on the CSV files of the click and conversion feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adloom.functions.csv import split_cells, unquote
from adloom.functions.sql import matching_labels, aliased_columns
from adloom.functions.text import parse_id
from adloom.functions.time import parse_time
from adloom.operators.rows import with_columns_computed_once, with_columns
from adloom.operators.skew import hot_keys_by_size, join_salted
from adloom.session import materialize
from adloom.tables import CLICKS, MAX_CONVERSION_TYPE_LENGTH

# The columns that a file's header must name. Staging also needs each record's id.
REQUIRED_COLUMNS = ("event_timestamp", "user_id", "ad_campaign_id", "conversion_type")

_ID_COLUMNS = ("click_conversion_id", "user_id", "ad_campaign_id")
IS_RECORD = "(line_no <> 1 AND line_text <> '')"


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """One row per file, with what its header says.

    `<column>_position` is the column's place in the header, counted from 1, or null. There are
    also `missing_columns`, `n_records` and `arrived_at`, when the file's first line was received.
    """
    names = f"if(line_no = 1, transform({split_cells('line_text')}, c -> {unquote('c')}), NULL)"
    positions = {
        f"{column}_position": (
            f"max(int(size(names) + 1 - nullif(array_position(reverse(names), '{column}'), 0)))"
        )
        for column in CLICKS.columns
    }
    facts = aliased_columns(
        arrived_at="min_by(received_at, line_no)",
        n_records=f"count_if({IS_RECORD})",
        **positions,
    )
    files = with_columns(lines, names=names).groupBy("file_id").agg(*facts)
    missing = matching_labels(
        {column: f"{column}_position IS NULL" for column in REQUIRED_COLUMNS}
    )
    return with_columns(files, missing_columns=missing)


def check_click_lines(lines: DataFrame) -> DataFrame:
    """Type and judge each line by the header of its file, and add the file's `run_date`.

    Headers and empty lines aren't records and have no outcome. The reasons 'refused_file' and
    'bad_quoting' stand alone. Otherwise a record has all that apply of 'missing_key',
    'bad_id:<column>', 'bad_timestamp' and 'too_long'.
    """
    # Written out, the files are broadcast while they are few. Beyond that a large one is salted.
    files = materialize(parse_file_headers(lines), "click-files")
    large = hot_keys_by_size("file_id", files, "n_records")
    described = join_salted(lines, files.drop("n_records"), large)
    split = with_columns(described, cells=split_cells("line_text"))

    def cell(column: str) -> str:
        content = unquote(f"try_element_at(cells, {column}_position)")
        return f"nullif({content if column == 'conversion_type' else f'trim({content})'}, '')"

    typed = with_columns_computed_once(
        with_columns_computed_once(
            split, **{f"{column}_cell": cell(column) for column in CLICKS.columns}
        ),
        **{column: parse_id(f"{column}_cell") for column in _ID_COLUMNS},
        event_timestamp=parse_time("event_timestamp_cell"),
        conversion_type="conversion_type_cell",
    )
    faults = {
        "missing_key": "click_conversion_id_cell IS NULL",
        **{f"bad_id:{c}": f"{c}_cell IS NOT NULL AND {c} IS NULL" for c in _ID_COLUMNS},
        "bad_timestamp": "event_timestamp_cell IS NOT NULL AND event_timestamp IS NULL",
        "too_long": f"length(conversion_type) > {MAX_CONVERSION_TYPE_LENGTH}",
    }
    reasons = f"""CASE
        WHEN size(missing_columns) > 0 THEN array('refused_file')
        WHEN cells IS NULL THEN array('bad_quoting')
        ELSE sort_array({matching_labels(faults)})
    END"""
    outcome = f"""CASE
        WHEN NOT {IS_RECORD} THEN NULL
        WHEN size(missing_columns) > 0 THEN 'refused'
        WHEN size(reasons) > 0 THEN 'quarantined'
        ELSE 'staged'
    END"""
    return with_columns_computed_once(typed, reasons=reasons).selectExpr(
        *lines.columns,
        *CLICKS.columns,
        "missing_columns",
        "reasons",
        f"{outcome} AS outcome",
        "date(arrived_at) AS run_date",
    )

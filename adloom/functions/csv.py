"""Strict parsing of individual CSV lines (RFC 4180).

Spark's CSV reader requires the same header in all files and silently repairs malformed quoting.
Each click file has its own header, and malformed lines must be reported.
"""

from __future__ import annotations

_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_cells(line: str) -> str:
    """Split a line into raw cells, preserving quotes. Return null if the quoting is malformed."""
    return rf"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE r'\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z'
            THEN regexp_extract_all({line} || ',', r'({_CELL_PATTERN}),', 1)
    END"""


def unquote(cell: str) -> str:
    """Strip the enclosing quotes and unescape doubled quotes in a cell from `split_cells`."""
    inner = f"substr({cell}, 2, length({cell}) - 2)"
    return f"""if(startswith({cell}, '"'), replace({inner}, '""', '"'), {cell})"""

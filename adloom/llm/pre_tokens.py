"""Pre-tokenization for byte-level BPE, with the same split boundaries as tiktoken.

What counts as a letter or digit depends on the regex engine's Unicode tables. tiktoken 0.14 uses
Unicode 16, so it treats newer letters and digits as symbols. This module does the same.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import regex

# The code points that became letters or digits after Unicode 16, in hexadecimal.
_NEWER_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_PATTERN = (
    "["
    + regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_RANGES
    )
    + "]"
)
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def pre_tokenize(texts: pa.Array, split_pattern: str) -> list[list[str]]:
    """Return the matches of `split_pattern` in each text."""
    pattern = regex.compile(split_pattern)
    has_newer_unicode = pc.match_substring_regex(
        texts, _NEWER_UNICODE_PATTERN
    ).to_pylist()
    return [
        (
            _split_masking_newer_unicode(pattern, text)
            if needs_masking
            else pattern.findall(text)
        )
        for text, needs_masking in zip(texts.to_pylist(), has_newer_unicode)
    ]


def _split_masking_newer_unicode(pattern: regex.Pattern, text: str) -> list[str]:
    matches = pattern.finditer(
        regex.sub(_NEWER_UNICODE_PATTERN, _REPLACEMENT_CHAR, text)
    )
    return [text[match.start() : match.end()] for match in matches]

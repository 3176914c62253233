"""Test secret scanning against Python's `re` module. All credentials here are fake."""

from __future__ import annotations

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adloom.llm import reports
from adloom.llm.secret_scan import (
    RULES,
    SecretRule,
    redact_secrets,
    scan_secrets,
    build_trigram_postings,
)
from adloom.llm.trigram_query import MATCH_ALL, build_trigram_query
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, edge_case_rows, read_documents, write_corpus

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "X" * 12
TEXTS_WITH_SECRETS = [
    f'😀é PassWord" : "made-up.1" api_key=short APIKEY={HEX}{ACCESS} {ACCESS[:-1]} {HEX[1:]}',
    f"token=token: not_found_again toKen=12345678 İ secret={ACCESS}\n{HEX.upper()} {HEX}",
    f"ghp_{'a1Z' * 12} xoxb-0000000000-made-up sk_live_{'Z' * 16} AIza{'z' * 35}",
    f"Bearer eyJ{'z' * 9}.eyJ{'z' * 9}.{'z' * 9} https://user:made-up@host.test/",
    "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    f"{HEX} " * 5_000,
]


def find_secret_spans(text, rules=RULES):
    matches = [
        (match.start(), rule_index, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [
        (rules[rule_index].kind, start, end)
        for start, rule_index, end in sorted(matches)
    ]


def expected_report_row(doc_id, text):
    def format_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    generic_spans = find_secret_spans(
        text, [*RULES[:2], SecretRule("hex", "[0-9a-f]+", 32)]
    )
    counts = [
        sum(span[0] == kind for span in generic_spans)
        for kind in ("assign", "access", "hex")
    ]
    return (
        doc_id,
        *counts,
        sha256(format_spans(generic_spans).encode()).hexdigest(),
        format_spans(find_secret_spans(text)),
    )


def matches_query(text, query):
    if isinstance(query, str):
        return query in text.lower()
    return {"AND": all, "OR": any}[query.operator](
        matches_query(text, term) for term in query.terms
    )


def test_report_matches_full_scan(spark, corpus_dir):
    expected = [expected_report_row(*row) for row in read_documents(corpus_dir)]
    assert_same_rows(reports.secret_findings(spark, corpus_dir).collect(), expected)


def test_detects_every_secret_kind_with_code_point_offsets(spark, tmp_path):
    rows = [
        *enumerate(TEXTS_WITH_SECRETS),
        (0, TEXTS_WITH_SECRETS[0]),
        (0, TEXTS_WITH_SECRETS[1]),
        (None, TEXTS_WITH_SECRETS[2]),
    ]
    assert {
        kind for text in TEXTS_WITH_SECRETS for kind, *_ in find_secret_spans(text)
    } == {r.kind for r in RULES}
    findings_df = reports.secret_findings(spark, write_corpus(tmp_path, rows))
    assert_same_rows(findings_df.collect(), [expected_report_row(*row) for row in rows])


def test_precomputed_index_determines_candidate_documents(spark):
    docs = documents(spark, [(1, f"{ACCESS} {HEX}"), (2, f"é{ACCESS} {HEX}")])
    postings = build_trigram_postings(docs).where("key_id = 2 OR trigram <> 'kia'")
    findings_df = scan_secrets(docs, postings=postings).selectExpr(
        "doc_id", "spans.kind"
    )
    assert_same_rows(findings_df.collect(), [(1, ["hex"]), (2, ["access", "hex"])])


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert (
        build_trigram_query("Ab(c|de?)f+").sql(str)
        == "((abc) OR (abd) OR (abd AND bde))"
    )
    for unindexable_pattern in (
        r"\p{L}abc",
        "abc[a-c&&b]",
        "abc|x",
        "(?x)a b c",
        "(?iu)secret",
        "straße",
    ):
        assert build_trigram_query(unindexable_pattern) == MATCH_ALL


PATTERNS = st.recursive(
    st.sampled_from(["abc", "Ab", "c", "[ab]", "[^a]", ".", r"\d", "[a-c]", r"\x62"]),
    lambda inner: st.one_of(
        st.tuples(inner, inner).map("".join),
        st.tuples(inner, inner).map(lambda pair: f"({'|'.join(pair)})"),
        st.builds(
            "(?:{}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{4,}"])
        ),
    ),
    max_leaves=8,
)


@settings(deadline=None, derandomize=True, max_examples=300)
@given(PATTERNS, st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    assert matches_query(
        data.draw(st.from_regex(pattern, fullmatch=True)), build_trigram_query(pattern)
    )


def test_redaction_merges_adjacent_secrets_and_preserves_other_text(spark):
    cases = {
        f'﻿😀 token = "{HEX}" and {ACCESS}﻿!': '﻿😀 *" and *﻿!',
        f"{HEX}{ACCESS}": "*",
        TEXTS_WITH_SECRETS[-1]: "* " * 5_000,
    }
    docs = documents(
        spark, [*edge_case_rows(), *[(4, text) for text in [*cases, *cases]]]
    )
    redacted_df = redact_secrets(docs, placeholder="*")
    assert redacted_df.columns == docs.columns
    expected = [*edge_case_rows(), *[(4, text) for text in [*cases.values()] * 2]]
    assert_same_rows(redacted_df.select("doc_id", "text").collect(), expected)


def test_scan_rejects_empty_rules(spark):
    with pytest.raises(ValueError, match="at least one rule"):
        scan_secrets(documents(spark, []), [])

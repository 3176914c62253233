"""Compile regular expressions to trigram queries, following Cox (2012).

A query is a Boolean expression over lowercase ASCII trigrams that every matching text satisfies.
Unsupported syntax adds no constraint, so a query can give false positives but no false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from re import _constants as codes
from re import _parser as parser
from typing import Literal, NamedTuple

# Limits on expanding alternatives into exact strings.
_MAX_STRINGS = 64
_MAX_CLASS_SIZE = 10
# Syntax that Python accepts but interprets differently from Java, whose engine runs the patterns.
_INCOMPATIBLE_SYNTAX = re.compile(r"&&|\[[^\]]*\[|\\[v0]|\(\?[a-zA-Z]*x")
_REPEAT_OPCODES = (codes.MAX_REPEAT, codes.MIN_REPEAT, codes.POSSESSIVE_REPEAT)


class TrigramQuery(NamedTuple):
    """An AND or OR over `terms`, each of which is a trigram or a nested query."""

    operator: Literal["AND", "OR"]
    terms: tuple[str | TrigramQuery, ...]

    @property
    def trigrams(self) -> set[str]:
        parts = (
            {term} if isinstance(term, str) else term.trigrams for term in self.terms
        )
        return set().union(*parts)

    def sql(self, predicate: Callable[[str], str]) -> str:
        """Render the query as SQL, using `predicate` to build the condition for each trigram."""
        parts = [
            predicate(term) if isinstance(term, str) else term.sql(predicate)
            for term in self.terms
        ]
        return f"({f' {self.operator} '.join(parts) or 'true'})"


MATCH_ALL = TrigramQuery("AND", ())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build the query for a Java regex, returning `MATCH_ALL` if no trigram is required."""
    if not pattern.isascii() or _INCOMPATIBLE_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(parser.parse(pattern.encode())))
    except re.error:
        return MATCH_ALL


def _analyze_sequence(items: Sequence[tuple]) -> set[str] | TrigramQuery:
    """Return the exact strings a concatenation matches, or a query if there are too many."""
    constraints, exact = [], {""}
    for opcode, argument in items:
        result = _analyze_item(opcode, argument)
        if isinstance(result, TrigramQuery):
            constraints += [_as_query(exact), result]
            exact = {""}
        elif len(exact) * len(result) > _MAX_STRINGS:
            constraints.append(_as_query(exact))
            exact = result
        else:
            exact = {prefix + suffix for prefix in exact for suffix in result}
    return _and_query([*constraints, _as_query(exact)]) if constraints else exact


def _analyze_item(opcode: int, argument) -> set[str] | TrigramQuery:
    if opcode is codes.LITERAL:
        return _analyze_character_class([(opcode, argument)])
    if opcode is codes.IN:
        return _analyze_character_class(argument)
    if opcode in (codes.AT, codes.ASSERT, codes.ASSERT_NOT):
        return {""}
    if opcode is codes.SUBPATTERN:
        return _analyze_sequence(argument[-1])
    if opcode is codes.BRANCH:
        return _analyze_alternation(
            [_analyze_sequence(branch) for branch in argument[1]]
        )
    if opcode in _REPEAT_OPCODES:
        low, high, items = argument
        if high <= 3:
            return _analyze_alternation(
                [_analyze_sequence([*items] * n) for n in range(low, high + 1)]
            )
        return _as_query(_analyze_sequence([*items] * min(low, 3)))
    return MATCH_ALL


def _analyze_character_class(members: Sequence[tuple]) -> set[str] | TrigramQuery:
    code_points = set()
    for opcode, argument in members:
        if opcode not in (codes.LITERAL, codes.RANGE):
            return MATCH_ALL
        low, high = argument if opcode is codes.RANGE else (argument, argument)
        code_points.update(range(low, high + 1))
    lowercased = {chr(code_point).lower() for code_point in code_points}
    return (
        lowercased
        if max(code_points) < 128 and len(lowercased) <= _MAX_CLASS_SIZE
        else MATCH_ALL
    )


def _analyze_alternation(
    branches: list[set[str] | TrigramQuery],
) -> set[str] | TrigramQuery:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _or_query(map(_as_query, branches))


def _as_query(known: set[str] | TrigramQuery) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _or_query(
        _and_query(text[i : i + 3] for i in range(len(text) - 2))
        for text in sorted(known)
    )


def _and_query(terms: Iterable[str | TrigramQuery]) -> TrigramQuery:
    return _combine_terms("AND", [term for term in terms if term != MATCH_ALL])


def _or_query(terms: Iterable[TrigramQuery]) -> TrigramQuery:
    branches = list(terms)
    return MATCH_ALL if MATCH_ALL in branches else _combine_terms("OR", branches)


def _combine_terms(
    operator: Literal["AND", "OR"], terms: list[str | TrigramQuery]
) -> TrigramQuery:
    distinct = tuple(dict.fromkeys(terms))
    is_single_query = len(distinct) == 1 and isinstance(distinct[0], TrigramQuery)
    return distinct[0] if is_single_query else TrigramQuery(operator, distinct)

"""Derive the trigrams that a text must contain to match a regular expression.

This follows Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are lowercase
printable ASCII. Unsupported syntax adds no constraints, so there are no false negatives.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# A subpattern is expanded into literals as long as it matches at most this many strings.
_MAX_EXPANSIONS = 12

# The characters of English prose, most frequent first. The order only affects performance.
_CHARS_BY_FREQUENCY = " etaoinshrdlcumwfgypb,.vkjxqz"


@dataclass(frozen=True)
class Query:
    """A Boolean AND or OR over trigrams and subqueries."""

    needs_all: bool
    parts: frozenset[Query | str]

    def trigrams(self) -> set[str]:
        return set().union(
            *({p} if isinstance(p, str) else p.trigrams() for p in self.parts)
        )

    def relaxed(self, limit: int) -> Query:
        """Return a weaker query in which each AND requires only its `limit` rarest trigrams."""
        terms = [part for part in self.parts if isinstance(part, str)]
        terms.sort(
            key=lambda part: (sorted(map(rarity, part), reverse=True), part),
            reverse=True,
        )
        subqueries = [
            part.relaxed(limit) for part in self.parts if isinstance(part, Query)
        ]
        return Query(
            self.needs_all,
            frozenset(subqueries + (terms[:limit] if self.needs_all else terms)),
        )


# An empty conjunction, which matches every text.
MATCH_ALL = Query(True, frozenset())


def trigram_query(pattern: str) -> Query:
    """Build the query for a regex, or return `MATCH_ALL` if it has no required trigrams.

    Patterns that use Java-only syntax also return `MATCH_ALL`.
    """
    try:
        with warnings.catch_warnings(action="error"):
            return _query_for_sequence(syntax.parse(pattern))
    except (re.error, FutureWarning):
        return MATCH_ALL


def rarity(character: str) -> int:
    """Return a character's frequency rank in English prose. Unlisted characters all rank last."""
    return (_CHARS_BY_FREQUENCY + character).index(character)


def _all_of(queries: Iterable[Query]) -> Query:
    parts = (query.parts if query.needs_all else {query} for query in queries)
    return Query(True, frozenset().union(*parts))


def _any_of(queries: Iterable[Query]) -> Query:
    alternatives = frozenset(queries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        Query(False, alternatives)
        if len(alternatives) > 1
        else next(iter(alternatives))
    )


def _query_for_strings(strings: set[str]) -> Query:
    return _any_of(
        Query(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in strings
    )


def _query_for_sequence(sequence: Iterable[tuple]) -> Query:
    clauses, literals = [], {""}
    for opcode, value in sequence:
        strings = _expand_element(opcode, value)
        if extended := _bounded_product(literals, strings):
            literals = extended
            continue
        clauses += [
            _query_for_strings(literals),
            MATCH_ALL if strings else _query_for_element(opcode, value),
        ]
        literals = (
            _bounded_product({text[-2:] for text in literals}, strings)
            or strings
            or {""}
        )
    return _all_of([*clauses, _query_for_strings(literals)])


def _query_for_element(opcode: int, value: tuple) -> Query:
    match opcode:
        case syntax.SUBPATTERN:
            return _query_for_sequence(value[-1])
        case syntax.BRANCH:
            return _any_of(map(_query_for_sequence, value[-1]))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, _, body = value
            return _query_for_sequence(list(body) * min(min_count, 3))
    return MATCH_ALL


def _expand_element(opcode: int, value: tuple | int) -> set[str] | None:
    """Return all strings a regex element matches, or None if they are too many or unknown."""
    match opcode:
        case syntax.LITERAL:
            return {chr(value).lower()} if 0x20 <= value < 0x7F else None
        case syntax.RANGE if value[1] - value[0] < _MAX_EXPANSIONS:
            return _bounded_union(
                _expand_element(syntax.LITERAL, c)
                for c in range(value[0], value[1] + 1)
            )
        case syntax.IN if (syntax.LITERAL, ord("[")) in value:
            raise re.error("Java may read this as a class within a class")
        case syntax.IN:
            return _bounded_union(_expand_element(*member) for member in value)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.SUBPATTERN:
            return _expand_sequence(value[-1])
        case syntax.BRANCH:
            return _bounded_union(map(_expand_sequence, value[-1]))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT if value[1] <= _MAX_EXPANSIONS:
            min_count, max_count, body = value
            return _bounded_union(
                _expand_sequence(list(body) * n)
                for n in range(min_count, max_count + 1)
            )
    return None


def _expand_sequence(sequence: Iterable[tuple]) -> set[str] | None:
    strings = {""}
    for element in sequence:
        strings = _bounded_product(strings, _expand_element(*element))
    return strings


def _bounded_product(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if prefixes is None or suffixes is None:
        return None
    return _bounded_union(
        {prefix + suffix for suffix in suffixes} for prefix in prefixes
    )


def _bounded_union(sets: Iterable[set[str] | None]) -> set[str] | None:
    sets = list(sets)
    if None in sets:
        return None
    strings = set().union(*sets)
    return strings if len(strings) <= _MAX_EXPANSIONS else None

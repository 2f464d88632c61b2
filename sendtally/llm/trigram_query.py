"""Build trigram queries that prefilter text for a regular expression (based on Cox, 2012).

A query is a lower-case ASCII trigram, ``AllOf`` or ``AnyOf``. It may produce false positives but
never false negatives. ``MATCH_ALL`` is the query for a pattern with no required trigrams.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# Split the pattern when an exact set would exceed this size. This only reduces selectivity.
_MAX_EXACT_SET_SIZE = 8


@dataclass(frozen=True)
class AllOf:
    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset["Query"]


Query = str | AllOf | AnyOf

MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build the trigram query for a pattern in the regex syntax shared by Python and Java."""
    return _sequence_query(syntax.parse(pattern))


def trigrams_of(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.parts))
    )


def _sequence_query(sequence: Iterable) -> Query:
    """Build a sequence's query, concatenating adjacent exact sets so trigrams can span nodes."""
    clauses, current_set = [], {""}
    for node in sequence:
        exact_set = _exact_set(*node)
        if extended_set := _concat_exact_sets(current_set, exact_set):
            current_set = extended_set
        else:
            clauses += [
                _exact_set_query(current_set),
                MATCH_ALL if exact_set else _subpattern_query(*node),
            ]
            current_set = exact_set or {""}
    return _all_of([*clauses, _exact_set_query(current_set)])


def _subpattern_query(opcode, value) -> Query:
    match opcode:
        case syntax.SUBPATTERN:
            return _sequence_query(value[-1])
        case syntax.BRANCH:
            return _any_of(map(_sequence_query, value[1]))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT if (
            value[0] > 0
        ):
            return _sequence_query(list(value[2]) * min(value[0], 3))
    return MATCH_ALL


def _exact_set(opcode, value) -> set[str] | None:
    """Return the lower-case strings a node can match, or None if they are too many or unknown."""
    match opcode:
        case syntax.LITERAL if value < 128:
            return {chr(value).lower()}
        case syntax.RANGE if value[1] < 128:
            return _union_exact_sets(
                {chr(code).lower()} for code in range(value[0], value[1] + 1)
            )
        case syntax.IN:
            return _union_exact_sets(_exact_set(*member) for member in value)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.SUBPATTERN:
            return _sequence_exact_set(value[-1])
        case syntax.BRANCH:
            return _union_exact_sets(map(_sequence_exact_set, value[1]))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT if value[1] <= _MAX_EXACT_SET_SIZE:
            min_count, max_count, body = value
            return _union_exact_sets(
                _sequence_exact_set(list(body) * n)
                for n in range(min_count, max_count + 1)
            )
    return None


def _sequence_exact_set(sequence: Iterable) -> set[str] | None:
    exact_set = {""}
    for node in sequence:
        exact_set = _concat_exact_sets(exact_set, _exact_set(*node))
    return exact_set


def _concat_exact_sets(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    return (
        prefixes
        and suffixes
        and _union_exact_sets(
            {prefix + suffix for suffix in suffixes} for prefix in prefixes
        )
    )


def _union_exact_sets(exact_sets: Iterable[set[str] | None]) -> set[str] | None:
    exact_sets = list(exact_sets)
    if None in exact_sets:
        return None
    merged = set().union(*exact_sets)
    return merged if len(merged) <= _MAX_EXACT_SET_SIZE else None


def _exact_set_query(exact_set: set[str]) -> Query:
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in exact_set
    )


def _all_of(queries: Iterable[Query]) -> Query:
    parts = frozenset().union(
        *(q.parts if isinstance(q, AllOf) else {q} for q in queries)
    )
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)

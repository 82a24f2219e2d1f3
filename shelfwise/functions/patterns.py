"""Helpers for search queries written as Java regular expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat,
    exists,
    lit,
    regexp_extract_all,
    regexp_replace,
    right,
    split,
    struct,
    transform,
    try_reflect,
    when,
)

_METACHAR_PATTERN = r"[\\^$.|?*+()\[{]"

# One regex token: an escape sequence, a simple character class, a repeat count, or a character.
_TOKEN_PATTERN = (
    r"\\(?:[pPxNb]\{[^}]*+\}|[pP].|x..|u....|k<[^>]*+>|[0-9]++|.)"
    r"|\[\^?+\]?+(?:\\.|[^\[\]\\])*+\]|\{[^}]*+\}|."
)
_QUANTIFIER_PATTERN = r"[?*+]|\{[^}]*+\}"
_LITERAL_TOKEN_PATTERN = r"(?s)\A(?:\\[^a-zA-Z0-9]|[^\\^$.|?*+()\[{])\z"
# Quoting, control escapes and the comments flag change token boundaries.
_UNSUPPORTED_SYNTAX_PATTERN = r"\\[Qc]|\(\?[a-zA-Z-]*x"
# Unicode noncharacters that delimit literals and alternatives, respectively.
_GAP, _OR = "\uffff", "\ufffe"


def to_case_insensitive_pattern(query: Column) -> Column:
    """Prefix the query with flags for Unicode case-insensitive matching."""
    return concat(lit("(?iu)"), query)


def quote(text: Column) -> Column:
    """Escape regex metacharacters so that the text matches literally."""
    return regexp_replace(text, _METACHAR_PATTERN, r"\\$0")


def is_literal_pattern(query: Column) -> Column:
    """Return whether the query contains no regex metacharacters."""
    return ~query.rlike(_METACHAR_PATTERN)


def is_valid(query: Column) -> Column:
    """Return whether the query compiles, using the same Java class that later executes it."""
    compiled = try_reflect(
        lit("java.util.regex.Pattern"),
        lit("compile"),
        to_case_insensitive_pattern(query),
    )
    return compiled.isNotNull()


def has_quantified_group(query: Column) -> Column:
    """Return whether the query may quantify a group, which makes Java recurse per repetition."""
    return query.rlike(r"\)\s*[*+{]")


def safe_regex_match(text: Column, query: Column) -> Column:
    """Return whether a valid query matches, or null if a long text overflows the JVM stack.

    In ``regexp_like``, the same stack overflow would crash the executor.
    """
    marked = try_reflect(
        lit("org.apache.commons.lang3.RegExUtils"),
        lit("replaceFirst"),
        text,
        to_case_insensitive_pattern(query),
        lit("$0!"),
    )
    return marked != text


def extract_required_literals(query: Column) -> Column:
    """Extract the literals that every match must contain, per alternative of a valid pattern.

    ``^the .*sea|ferr?y`` yields ``[['the ', 'sea'], ['fer', 'y']]`` plus some empty strings.
    Extraction is conservative: groups are skipped, and unsupported syntax yields no literals.
    """
    unwrapped = regexp_replace(
        query, r"\A\^?\((?:\?:|(?!\?))([^()\\\[]*+)\)\$?\z", "$1"
    )
    tokens = regexp_extract_all(
        unwrapped, lit(f"(?s)(?:{_TOKEN_PATTERN})(?:{_QUANTIFIER_PATTERN})*+"), 0
    )

    def consume_token(state: Column, token: Column) -> Column:
        depth = state["depth"] + token.startswith("(").cast("int")
        next_char = (
            when(depth > 0, _GAP)
            .when(token.startswith("|"), _OR)
            .when(token.rlike(_LITERAL_TOKEN_PATTERN), right(token, lit(1)))
            .otherwise(_GAP)
        )
        depth -= token.startswith(")").cast("int")
        return struct(
            depth.alias("depth"), concat(state["texts"], next_char).alias("texts")
        )

    initial_state = struct(lit(0).alias("depth"), lit("").alias("texts"))
    # A standalone bracket token opens a nested character class.
    is_unsupported = query.rlike(_UNSUPPORTED_SYNTAX_PATTERN) | exists(
        tokens, lambda token: token.rlike(r"\A\[[^]]*+\z")
    )
    literals = when(is_unsupported, "").otherwise(
        aggregate(tokens, initial_state, consume_token)["texts"]
    )
    return transform(split(literals, _OR), lambda alternative: split(alternative, _GAP))


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams in the text."""
    return array_distinct(regexp_extract_all(text, lit(r"(?s)(?=(...))"), 1))
